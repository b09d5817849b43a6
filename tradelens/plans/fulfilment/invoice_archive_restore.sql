SELECT * FROM invoice_lines JOIN invoices USING (invoice_id)
