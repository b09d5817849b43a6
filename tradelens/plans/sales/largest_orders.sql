SELECT (row_number() OVER (ORDER BY order_total DESC, order_id))::INT AS order_rank,
       order_id, customer_id, order_date, order_total
FROM order_totals
WHERE order_total IS NOT NULL
QUALIFY order_rank <= 100
