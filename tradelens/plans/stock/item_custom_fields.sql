SELECT stock_item_id,
       CASE WHEN custom_fields IS NULL THEN 'missing' WHEN fields IS NULL THEN 'invalid' ELSE 'ok' END
           AS json_status,
       origin AS country_of_manufacture,
       if(json_type(fields, '$.Range') IN ('ARRAY', 'OBJECT'), NULL, fields ->> '$.Range') AS item_range,
       if(json_type(fields, '$.ShelfLife') IN ('ARRAY', 'OBJECT'), NULL, fields ->> '$.ShelfLife')
           AS shelf_life,
       if(json_type(fields, '$.Tags[0]') IN ('ARRAY', 'OBJECT'), NULL, fields ->> '$.Tags[0]') AS first_tag,
       if(json_type(fields, '$.Tags') IN ('ARRAY', 'OBJECT'), fields ->> '$.Tags', NULL) AS tags_json,
       if(json_type(fields, '$.CountryOfManufacture') IN ('ARRAY', 'OBJECT'),
          fields ->> '$.CountryOfManufacture', NULL) AS countries_json
FROM item_origins
