WITH winners AS (
    SELECT delivery_city_id AS city_id, stock_item_id, count(*) AS line_count
    FROM sold_lines
    JOIN stock_items USING (stock_item_id)
    JOIN companies ON company_id = customer_id
    WHERE year(order_date) = 2016
    GROUP BY delivery_city_id, stock_item_id
    QUALIFY line_count = max(line_count) OVER (PARTITION BY delivery_city_id)
)
SELECT city_id, stock_item_id, coalesce(line_count::VARCHAR, 'No Sales') AS sales_label
FROM (SELECT DISTINCT city_id FROM current_cities) LEFT JOIN winners USING (city_id)
