SELECT stock_item_id, sum(quantity)::BIGINT AS units_sold, sum(total_excluding_tax) AS net_amount
FROM priced_lines
WHERE year(order_date) = 2016
GROUP BY ALL
