WITH mug_lines AS (
    SELECT customer_id, count(*) AS line_count
    FROM sold_lines JOIN stock_items USING (stock_item_id)
    WHERE year(order_date) = 2016 AND contains(lower(stock_item_name), 'mug')
    GROUP BY ALL
)
SELECT company_name AS customer_name, customer_id, c.phone_number, full_name AS primary_contact_name
FROM mug_lines
JOIN companies c ON company_id = customer_id
JOIN people ON person_id = primary_contact_person_id
WHERE line_count < 10
