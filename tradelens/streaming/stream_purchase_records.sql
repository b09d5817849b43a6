SELECT document_id, record_index, sent_at,
       if(json_type(record, '$.StockItemName') = 'VARCHAR', record ->> '$.StockItemName', NULL)
           AS stock_item_name,
       if(json_type(record, '$.SupplierReference') = 'VARCHAR', record ->> '$.SupplierReference', NULL)
           AS supplier_reference,
       if(json_type(record, '$.OrderDate') = 'VARCHAR', record ->> '$.OrderDate', NULL) AS order_date_text
FROM purchase_records
WHERE json_type(record) = 'OBJECT'
