SELECT stock_item_id, stock_item_name FROM stock_items WHERE contains(lower(stock_item_name), 'mug')
