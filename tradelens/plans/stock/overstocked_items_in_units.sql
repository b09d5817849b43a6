SELECT stock_item_id,
       sum(if(movement_type = 'sale', -units, 0))::BIGINT AS units_sold,
       sum(if(movement_type = 'purchase', units, 0))::BIGINT AS units_purchased,
       sum(units)::BIGINT AS surplus_units
FROM stock_movements
WHERE year(movement_date) = 2015
GROUP BY ALL
HAVING surplus_units > 0
