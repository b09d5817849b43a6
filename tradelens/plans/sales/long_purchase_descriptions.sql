SELECT min(stock_item_name) AS stock_item_name
FROM stock_items
SEMI JOIN (FROM purchase_order_lines WHERE length(rtrim(description, ' ')) >= 10) USING (stock_item_id)
GROUP BY lower(rtrim(stock_items.stock_item_name, ' '))
