WITH sold AS (
    SELECT stock_item_id, sum(quantity)::BIGINT AS sold_quantity
    FROM sold_lines WHERE year(order_date) = 2015 GROUP BY ALL
),
bought AS (
    SELECT stock_item_id, sum(ordered_outers)::BIGINT AS purchased_quantity
    FROM purchase_order_lines WHERE year(order_date) = 2015 GROUP BY ALL
)
SELECT stock_item_id, sold_quantity, purchased_quantity
FROM stock_items JOIN sold USING (stock_item_id) JOIN bought USING (stock_item_id)
WHERE sold_quantity < purchased_quantity
