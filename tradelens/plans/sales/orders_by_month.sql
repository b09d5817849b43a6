SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month, count(*) AS order_count
FROM sales_orders
GROUP BY ALL
