SELECT invoice_id, order_id, (confirmed_delivery_time::DATE - expected_delivery_date)::INT AS days_late
FROM invoices JOIN sales_orders USING (order_id)
WHERE days_late > 0
