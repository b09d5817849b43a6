SELECT stock_item_id FROM purchase_order_lines EXCEPT SELECT stock_item_id FROM order_lines
