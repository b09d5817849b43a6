SELECT o.order_id, o.customer_id, t.order_id AS total_order_id, t.order_total
FROM sales_orders o LEFT JOIN order_totals t ON t.order_id = o.order_id
