SELECT row_number() OVER (ORDER BY lower(rtrim(stock_item_name, ' ')), stock_item_id) AS entry_no,
       stock_item_id, stock_item_name
FROM stock_items
