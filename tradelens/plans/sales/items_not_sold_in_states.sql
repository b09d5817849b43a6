WITH sold_there AS (
    SELECT stock_item_id
    FROM current_cities
    JOIN companies ON delivery_city_id = city_id
    JOIN invoices ON customer_id = company_id
    JOIN invoice_lines USING (invoice_id)
    WHERE lower(rtrim(state_province_name, ' ')) IN ('alabama', 'georgia') AND year(invoice_date) = 2014
)
SELECT stock_item_id, stock_item_name
FROM stock_items ANTI JOIN sold_there USING (stock_item_id)
