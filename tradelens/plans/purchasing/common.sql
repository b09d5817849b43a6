-- Terms that the purchasing statements share.
WITH purchase_members AS (
    SELECT document_id, sent_at, record_index, member_name, value ->> '$' AS member_value,
           CASE json_type(value) WHEN 'NULL' THEN 0 WHEN 'VARCHAR' THEN 1 WHEN 'BOOLEAN' THEN 3
                                 WHEN 'ARRAY' THEN 4 WHEN 'OBJECT' THEN 5 ELSE 2 END AS member_type
    FROM (SELECT *, unnest(json_keys(record)) AS member_name, unnest(json_extract(record, '$.*')) AS value
          FROM purchase_records
          WHERE json_type(record) = 'OBJECT')
),
record_texts AS (
    SELECT *,
           if(json_type(record, '$.StockItemName') = 'VARCHAR', record ->> '$.StockItemName', NULL) AS name,
           record ->> '$.Supplier' AS supplier,
           record ->> '$.UnitPrice' AS price,
           record ->> '$.OrderDate' AS ordered_on,
           if(json_type(record, '$.OuterPackageId') = 'ARRAY',
              record ->> '$.OuterPackageId[*]', [record ->> '$.OuterPackageId']) AS packages
    FROM purchase_records
),
typed_records AS (
    SELECT document_id, sent_at, record_index, json_type(record) = 'OBJECT' AS is_object,
           if(trim(name, ' ') <> '', name, NULL) AS stock_item_name,
           if(supplier SIMILAR TO '\d{1,18}', supplier, NULL)::BIGINT AS supplier_id,
           if(price SIMILAR TO '\d{1,16}(\.\d\d?)?', price, NULL)::DECIMAL(18, 2) AS unit_price,
           if(len([id FOR id IN packages IF id SIMILAR TO '\d{1,18}']) = len(packages), packages, NULL)::BIGINT[]
               AS outer_package_ids,
           if(ordered_on SIMILAR TO '\d{4}-\d\d-\d\d' AND ordered_on >= '0001', try_cast(ordered_on AS DATE), NULL)
               AS order_date
    FROM record_texts
)
