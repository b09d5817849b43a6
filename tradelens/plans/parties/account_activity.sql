SELECT customer_id, order_date AS activity_date, 'order' AS activity FROM sales_orders
UNION ALL
SELECT customer_id, invoice_date, 'invoice' FROM invoices
