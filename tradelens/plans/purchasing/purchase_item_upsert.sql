WITH offers AS (
    SELECT DISTINCT ON (name_key) lower(rtrim(stock_item_name, ' ')) AS name_key,
           stock_item_name AS offered_name, unit_price AS offered_price
    FROM typed_records
    WHERE stock_item_name IS NOT NULL AND unit_price IS NOT NULL
    ORDER BY name_key, sent_at DESC, document_id DESC, record_index DESC
)
SELECT stock_item_id, stock_item_name, coalesce(offered_price, unit_price) AS unit_price,
       if(offered_price <> stock_items.unit_price, 'updated', 'unchanged') AS merge_action
FROM stock_items LEFT JOIN offers ON name_key = lower(rtrim(stock_item_name, ' '))
UNION ALL
SELECT (SELECT coalesce(max(stock_item_id), 0) FROM stock_items) + row_number() OVER (ORDER BY offered_name),
       offered_name, offered_price, 'inserted'
FROM offers ANTI JOIN stock_items ON name_key = lower(rtrim(stock_item_name, ' '))
