SELECT supplier_id, part_no, count(*) AS row_count,
       '[' || string_agg(
           concat('{"stock_item_id":', stock_item_id, ',"barcode":' || to_json(barcode),
                  ',"unit_price":', unit_price, ',"recommended_retail_price":' || recommended_retail_price, '}'),
           ',' ORDER BY stock_item_id
       ) || ']' AS document
FROM (SELECT *, (row_number() OVER (PARTITION BY supplier_id ORDER BY stock_item_id) - 1) // 50000 AS part_no
      FROM stock_items)
GROUP BY ALL
