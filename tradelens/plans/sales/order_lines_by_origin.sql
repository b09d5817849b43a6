SELECT min(origin) AS country, count(*) AS line_count
FROM sold_lines JOIN item_origins USING (stock_item_id)
WHERE year(order_date) = 2015
GROUP BY lower(rtrim(origin, ' '))
UNION ALL
VALUES ('USA', 0)
