SELECT stock_item_id, supplier_id, sum(ordered_outers)::BIGINT AS outers_purchased
FROM purchase_order_lines
GROUP BY stock_item_id, supplier_id
QUALIFY outers_purchased = max(outers_purchased) OVER (PARTITION BY stock_item_id)
