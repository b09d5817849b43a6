SELECT invoice_id, order_id, customer_id, invoice_date, confirmed_delivery_time,
       count(invoice_line_id) AS line_count
FROM invoices LEFT JOIN invoice_lines USING (invoice_id)
WHERE confirmed_delivery_time IS NULL OR confirmed_delivery_time >= TIMESTAMP '2014-01-01'
GROUP BY ALL
