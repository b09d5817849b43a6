SELECT stock_item_id, concat_ws(', ', concat_ws(' ', brand, rtrim(stock_item_name, ' ')), item_size) AS label
FROM stock_items
