SELECT invoice_id, customer_id, invoice_date, full_name AS contact_name, phone_number
FROM invoices LEFT JOIN people ON person_id = contact_person_id
WHERE confirmed_delivery_time IS NULL
