SELECT stock_item_id, stock_item_name, unit_price,
       CASE WHEN is_chiller_stock AND json_type(fields, '$.Range') NOT IN ('ARRAY', 'OBJECT')
            THEN fields ->> '$.Range' END AS item_range,
       CASE WHEN is_chiller_stock AND json_type(fields, '$.ShelfLife') NOT IN ('ARRAY', 'OBJECT')
            THEN fields ->> '$.ShelfLife' END AS shelf_life
FROM item_fields
