WITH open_keys AS (SELECT * FROM dimension_keys WHERE year(valid_to) = 9999)
SELECT order_id, order_date AS order_date_key,
       (SELECT max(dimension_key) FROM open_keys d WHERE d.customer_id = l.customer_id) AS customer_key,
       (SELECT max(dimension_key) FROM open_keys d WHERE d.stock_item_id = l.stock_item_id) AS stock_item_key,
       quantity, total_excluding_tax, tax_amount, total_including_tax
FROM priced_lines l
