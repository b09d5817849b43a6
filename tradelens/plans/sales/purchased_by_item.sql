SELECT stock_item_id, stock_item_name, sum(ordered_outers)::BIGINT AS total_quantity
FROM purchase_order_lines JOIN stock_items USING (stock_item_id)
WHERE year(order_date) = 2013
GROUP BY ALL
