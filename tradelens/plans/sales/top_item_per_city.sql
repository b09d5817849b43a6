SELECT city_id, stock_item_id, count(*) AS line_count
FROM sold_lines
JOIN stock_items USING (stock_item_id)
JOIN companies ON company_id = customer_id
JOIN current_cities ON city_id = delivery_city_id
WHERE year(order_date) = 2016
GROUP BY city_id, stock_item_id
QUALIFY line_count = max(line_count) OVER (PARTITION BY city_id)
