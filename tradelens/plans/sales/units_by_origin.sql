SELECT min(origin) AS country, coalesce(sum(quantity), 0)::BIGINT AS units_sold
FROM item_origins LEFT JOIN (FROM sold_lines WHERE year(order_date) = 2015) USING (stock_item_id)
GROUP BY lower(rtrim(origin, ' '))
