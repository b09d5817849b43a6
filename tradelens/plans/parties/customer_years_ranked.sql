SELECT *, (rank() OVER (PARTITION BY customer_id ORDER BY order_count DESC))::INT AS year_rank
FROM (
    SELECT customer_id, year(order_date)::INT AS order_year, count(*) AS order_count FROM sales_orders GROUP BY ALL
)
