SELECT stock_item_id, stock_item_name FROM item_origins WHERE lower(rtrim(origin, ' ')) = 'china'
