SELECT stock_item_id, stock_item_name, coalesce(recommended_retail_price::VARCHAR, 'On request') AS retail_price
FROM stock_items
