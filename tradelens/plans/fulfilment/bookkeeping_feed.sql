SELECT invoice_id::VARCHAR AS voucher_no, customer_id::VARCHAR AS account_no,
       invoice_date::TIMESTAMP AS booked_at,
       trunc(sum(quantity * unit_price::DECIMAL(38, 2)))::BIGINT AS whole_amount
FROM invoices JOIN invoice_lines USING (invoice_id)
GROUP BY ALL
