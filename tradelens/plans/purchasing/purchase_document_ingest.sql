SELECT document_id, record_index,
       CASE WHEN NOT is_object THEN 'not_object'
            WHEN stock_item_name IS NULL THEN 'bad_name'
            WHEN supplier_id IS NULL THEN 'bad_supplier'
            WHEN unit_price IS NULL THEN 'bad_price'
            WHEN order_date IS NULL THEN 'bad_date'
            ELSE 'ok' END AS record_status,
       stock_item_name, supplier_id, unit_price, outer_package_ids, order_date
FROM typed_records
UNION ALL BY NAME
SELECT document_id, -1 AS record_index, 'bad_document' AS record_status
FROM parsed_documents
WHERE records IS NULL
