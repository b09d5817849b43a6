SELECT o.order_id, o.backorder_order_id, t.order_total AS backorder_total
FROM sales_orders o LEFT JOIN order_totals t ON t.order_id = o.backorder_order_id
WHERE o.backorder_order_id IS NOT NULL
