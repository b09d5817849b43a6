SELECT (invoice_date - order_date)::INT AS days_to_invoice, count(*) AS invoice_count
FROM invoices JOIN sales_orders USING (order_id)
GROUP BY ALL
