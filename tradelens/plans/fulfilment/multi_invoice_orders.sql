SELECT order_id FROM invoices GROUP BY ALL HAVING count(*) > 1
