SELECT * EXCLUDE (custom_fields, stock_groups, fields, origin),
       origin AS country_of_manufacture, NULL::VARCHAR AS item_range, NULL::VARCHAR AS shelf_life
FROM item_origins
