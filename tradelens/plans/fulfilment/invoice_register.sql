SELECT row_number() OVER (ORDER BY batch_no, customer_id, invoice_id) AS register_id, *
FROM (
    SELECT (2 + sign(year(invoice_date) - 2015))::INT AS batch_no, invoice_id, customer_id, invoice_date
    FROM invoices
)
