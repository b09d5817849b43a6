SELECT continent_name, country_id, country_name, sum(quantity * unit_price::DECIMAL(38, 2)) AS amount_invoiced
FROM invoice_lines
JOIN invoices USING (invoice_id)
JOIN companies ON company_id = customer_id
JOIN (SELECT DISTINCT city_id, country_id FROM current_cities) ON city_id = delivery_city_id
JOIN countries USING (country_id)
GROUP BY ALL
