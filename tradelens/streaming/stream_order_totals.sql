SELECT order_id, order_date, customer_id, count(*) AS line_count,
       sum(quantity * unit_price::DECIMAL(38, 2)) AS order_total
FROM sold_lines
GROUP BY ALL
