SELECT order_year::INT AS order_year,
       sum(if(stock_group_name = 'Airline Novelties', quantity, 0))::BIGINT AS airline_novelties,
       sum(if(stock_group_name = 'Clothing', quantity, 0))::BIGINT AS clothing,
       sum(if(stock_group_name = 'Computing Novelties', quantity, 0))::BIGINT AS computing_novelties,
       sum(if(stock_group_name = 'Furry Footwear', quantity, 0))::BIGINT AS furry_footwear,
       sum(if(stock_group_name = 'Mugs', quantity, 0))::BIGINT AS mugs,
       sum(if(stock_group_name = 'Novelty Items', quantity, 0))::BIGINT AS novelty_items,
       sum(if(stock_group_name = 'Packaging Materials', quantity, 0))::BIGINT AS packaging_materials,
       sum(if(stock_group_name = 'Toys', quantity, 0))::BIGINT AS toys,
       sum(if(stock_group_name = 'T-Shirts', quantity, 0))::BIGINT AS t_shirts,
       sum(if(stock_group_name = 'USB Novelties', quantity, 0))::BIGINT AS usb_novelties
FROM generate_series(2013, 2017) calendar(order_year)
LEFT JOIN (FROM sold_lines JOIN item_group_names USING (stock_item_id)) ON year(order_date) = order_year
GROUP BY ALL
