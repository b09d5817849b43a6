SELECT stock_group_name,
       sum(if(year(order_date) = 2013, quantity, 0))::BIGINT AS y2013,
       sum(if(year(order_date) = 2014, quantity, 0))::BIGINT AS y2014,
       sum(if(year(order_date) = 2015, quantity, 0))::BIGINT AS y2015,
       sum(if(year(order_date) = 2016, quantity, 0))::BIGINT AS y2016,
       sum(if(year(order_date) = 2017, quantity, 0))::BIGINT AS y2017
FROM item_group_names LEFT JOIN sold_lines USING (stock_item_id)
GROUP BY ALL
