SELECT stock_item_id, stock_item_name, company_name AS supplier_name, phone_number
FROM stock_items JOIN companies ON company_id = supplier_id
