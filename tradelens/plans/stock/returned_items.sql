SELECT stock_item_id, stock_item_name
FROM stock_items
WHERE stock_item_id IN (SELECT stock_item_id FROM order_lines WHERE quantity < 0)
