SELECT stock_item_id, is_chiller_stock,
       if(json_type(fields, '$.ShelfLife') IN ('ARRAY', 'OBJECT'), NULL, fields ->> '$.ShelfLife') AS shelf_life
FROM item_fields
