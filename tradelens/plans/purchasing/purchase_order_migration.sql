WITH first_items AS (
    SELECT lower(rtrim(stock_item_name, ' ')) AS name_key, min(stock_item_id) AS stock_item_id
    FROM stock_items
    GROUP BY ALL
),
packs AS (
    SELECT document_id, record_index, try_cast(sum(ordered_outers) AS INT) AS ordered_outers
    FROM purchase_quantities
    GROUP BY ALL
)
SELECT (SELECT coalesce(max(purchase_order_id), 0) FROM purchase_order_lines)
           + dense_rank() OVER (ORDER BY sent_at, document_id, supplier_id, order_date) AS purchase_order_id,
       supplier_id, order_date, stock_item_id, ordered_outers, stock_item_name AS description,
       document_id, record_index
FROM typed_records
JOIN first_items ON name_key = lower(rtrim(stock_item_name, ' '))
JOIN companies ON company_id = supplier_id AND is_supplier
JOIN packs USING (document_id, record_index)
WHERE unit_price IS NOT NULL AND order_date IS NOT NULL AND ordered_outers > 0
