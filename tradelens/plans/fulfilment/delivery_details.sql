SELECT stock_item_name, concat(delivery_address_line1, delivery_address_line2) AS delivery_address,
       state_province_name, city_name, country_name, company_name AS customer_name,
       companies.phone_number AS customer_phone, quantity, people.phone_number AS contact_phone
FROM invoices
JOIN people ON person_id = contact_person_id
JOIN companies ON company_id = invoices.customer_id
JOIN current_cities ON city_id = postal_city_id
JOIN countries USING (country_id)
JOIN sold_lines USING (order_id)
JOIN stock_items USING (stock_item_id)
WHERE order_date = DATE '2014-07-01'
