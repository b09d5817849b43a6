SELECT invoice_id, invoice_date, billed.dimension_key AS billed_customer_key,
       ordering.dimension_key AS ordering_customer_key
FROM invoices i
JOIN sales_orders o USING (order_id)
JOIN dimension_keys billed ON billed.customer_id = i.customer_id
JOIN dimension_keys ordering ON ordering.customer_id = o.customer_id
