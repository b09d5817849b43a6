SELECT order_id, count(*) AS invoice_count, min(invoice_date) AS first_invoice_date,
       max(invoice_date) AS last_invoice_date, 1::BIGINT AS alert_count
FROM invoices
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING invoice_count > 1
