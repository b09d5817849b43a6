SELECT customer_id, count(DISTINCT order_id) AS order_count,
       sum(quantity * unit_price::DECIMAL(38, 2)) AS amount_ordered
FROM sold_lines
WHERE year(order_date) = 2016
GROUP BY ALL
