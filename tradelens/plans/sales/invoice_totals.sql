SELECT i.*, t.order_id AS total_order_id, t.order_total
FROM invoices i LEFT JOIN order_totals t ON t.order_id = i.order_id
