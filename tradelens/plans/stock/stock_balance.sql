WITH sales AS (
    SELECT stock_group_id, sum(quantity)::BIGINT AS sold
    FROM item_group_ids JOIN order_lines USING (stock_item_id) GROUP BY ALL
),
purchases AS (
    SELECT stock_group_id, sum(ordered_outers)::BIGINT AS purchased
    FROM item_group_ids JOIN purchase_order_lines USING (stock_item_id) GROUP BY ALL
)
SELECT stock_group_id, sold, purchased, purchased - sold AS remaining_stock
FROM sales JOIN purchases USING (stock_group_id)
