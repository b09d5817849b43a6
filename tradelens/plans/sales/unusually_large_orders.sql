SELECT order_id, customer_id, order_total
FROM order_totals
WINDOW account AS (PARTITION BY customer_id)
QUALIFY order_total * count(order_total) OVER account > 3 * sum(order_total) OVER account
