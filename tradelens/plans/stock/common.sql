-- Terms that the stock statements share.
WITH stock_movements AS (
    SELECT order_date AS movement_date, stock_item_id, 'purchase' AS movement_type,
           purchase_order_id AS source_id, bought.supplier_id AS company_id,
           ordered_outers::BIGINT * quantity_per_outer AS units
    FROM purchase_order_lines bought JOIN stock_items USING (stock_item_id)
    UNION ALL
    SELECT order_date, stock_item_id, 'sale', order_id, customer_id, -quantity::BIGINT
    FROM sold_lines JOIN stock_items USING (stock_item_id)
)
