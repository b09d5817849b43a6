WITH activity AS (
    SELECT customer_id, active_year,
           lag(active_year) OVER (PARTITION BY customer_id ORDER BY active_year) AS previous_year,
           lead(active_year) OVER (PARTITION BY customer_id ORDER BY active_year) AS next_year
    FROM (SELECT DISTINCT customer_id, year(order_date) AS active_year FROM sales_orders)
),
calendar AS (
    SELECT unnest(generate_series(min(active_year), max(active_year)))::INT AS order_year FROM activity
)
SELECT order_year,
       count(customer_id) AS active_customers,
       count(customer_id) FILTER (previous_year IS NULL) AS new_customers,
       count(customer_id) FILTER (previous_year = order_year - 1) AS retained_customers,
       count(customer_id) FILTER (previous_year < order_year - 1) AS returned_customers,
       (SELECT count(*) FROM activity gone WHERE gone.next_year IS NULL AND gone.active_year < order_year)
           AS lapsed_customers
FROM calendar LEFT JOIN activity ON active_year = order_year
GROUP BY order_year
