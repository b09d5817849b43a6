WITH customer_years (customer_id, order_year, active_months) AS (
    SELECT customer_id, year(order_date)::INT, count(DISTINCT month(order_date)) FROM sales_orders GROUP BY ALL
)
SELECT order_year, active_months, count(*) AS customer_count FROM customer_years GROUP BY ALL
