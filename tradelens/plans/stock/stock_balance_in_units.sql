WITH sales AS (
    SELECT stock_group_id, coalesce(sum(quantity), 0)::BIGINT AS units_sold
    FROM item_group_ids LEFT JOIN order_lines USING (stock_item_id) GROUP BY ALL
),
purchases AS (
    SELECT stock_group_id, sum(if(movement_type = 'purchase', units, 0))::BIGINT AS units_purchased
    FROM item_group_ids LEFT JOIN stock_movements USING (stock_item_id) GROUP BY ALL
)
SELECT stock_group_id, units_sold, units_purchased, units_purchased - units_sold AS remaining_units
FROM sales JOIN purchases USING (stock_group_id)
