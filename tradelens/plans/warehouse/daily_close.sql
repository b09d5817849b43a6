WITH calls (call_no, load_date) AS (
    VALUES (1, DATE '2015-01-01'), (2, DATE '2015-01-02'), (3, DATE '2016-06-17'), (4, DATE '2016-09-03'),
           (5, DATE '2014-04-11'), (6, DATE '2015-01-01')
),
sized AS (
    SELECT *,
           (SELECT count(*) FROM order_totals WHERE order_date = load_date) AS batch_rows,
           (SELECT count(DISTINCT invoice_id) FROM invoices JOIN invoice_lines USING (invoice_id)
            WHERE invoice_date = load_date) AS invoice_count,
           (SELECT count(*) FROM invoices JOIN invoice_lines USING (invoice_id)
            WHERE invoice_date = load_date) AS line_count,
           year(load_date) >= 2015 AND call_no = min(call_no) OVER (PARTITION BY load_date) AS is_new_day,
           list(load_date) OVER (ORDER BY call_no) AS days_so_far
    FROM calls
)
SELECT call_no, load_date, batch_rows, is_new_day OR batch_rows = 0 AS accepted,
       (SELECT count(*) FROM order_totals
        WHERE year(order_date) < 2015 OR list_contains(days_so_far, order_date)) AS stored_orders,
       (SELECT coalesce(sum(trunc(order_total)), 0)::BIGINT FROM order_totals
        WHERE year(order_date) < 2015 OR list_contains(days_so_far, order_date)) AS stored_total,
       call_no::BIGINT AS archive_id,
       (sum(invoice_count) OVER (ORDER BY call_no))::BIGINT AS archived_invoices,
       (sum(line_count) OVER (ORDER BY call_no))::BIGINT AS archived_lines
FROM sized
