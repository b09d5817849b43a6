WITH open_keys AS (SELECT * FROM dimension_keys WHERE year(valid_to) = 9999),
all_lines AS (
    SELECT order_id, 0 AS revision_no, false AS is_withdrawn, stock_item_id, quantity, unit_price, tax_rate
    FROM order_lines
    UNION ALL
    SELECT order_id, revision_no, is_withdrawn, stock_item_id, quantity, unit_price, tax_rate
    FROM (SELECT DISTINCT * FROM order_line_revisions)
),
latest AS (
    SELECT *, quantity * unit_price::DECIMAL(38, 2) AS net
    FROM all_lines JOIN sales_orders USING (order_id)
    QUALIFY revision_no = max(revision_no) OVER (PARTITION BY order_id)
)
SELECT order_id, revision_no, order_date AS order_date_key,
       (SELECT max(dimension_key) FROM open_keys d WHERE d.customer_id = l.customer_id) AS customer_key,
       (SELECT max(dimension_key) FROM open_keys d WHERE d.stock_item_id = l.stock_item_id) AS stock_item_key,
       quantity,
       net::DECIMAL(18, 2) AS total_excluding_tax,
       round(net * tax_rate * 0.01, 2)::DECIMAL(18, 2) AS tax_amount,
       round(net + net * tax_rate * 0.01, 2)::DECIMAL(18, 2) AS total_including_tax
FROM latest l
WHERE NOT is_withdrawn
