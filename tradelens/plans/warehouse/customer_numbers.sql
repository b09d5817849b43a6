SELECT row_number() OVER (ORDER BY min(order_date), customer_id) AS customer_no, customer_id,
       min(order_date) AS first_order_date
FROM sales_orders
GROUP BY customer_id
