SELECT stock_item_id, stock_item_name, supplier_id, lead_time_days
FROM stock_items
WHERE is_chiller_stock AND lead_time_days >= 14
