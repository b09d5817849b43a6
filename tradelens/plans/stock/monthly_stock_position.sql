SELECT *,
       (sum(units_purchased - units_sold) OVER (PARTITION BY stock_item_id ORDER BY month_start))::BIGINT
           AS closing_units
FROM (
    SELECT stock_item_id, date_trunc('month', movement_date)::DATE AS month_start,
           sum(if(movement_type = 'purchase', units, 0))::BIGINT AS units_purchased,
           sum(if(movement_type = 'sale', -units, 0))::BIGINT AS units_sold
    FROM stock_movements
    GROUP BY ALL
)
