SELECT stock_item_id, any_value(supplier_id) AS supplier_id
FROM purchase_order_lines
GROUP BY stock_item_id
HAVING count(DISTINCT purchase_order_lines.supplier_id) = 1
