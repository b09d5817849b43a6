SELECT order_id, customer_id, order_date, stock_item_id, quantity,
       total_excluding_tax, tax_amount, total_including_tax,
       CASE WHEN last_edited_when >= TIMESTAMP '2015-12-01' THEN 10
            WHEN last_edited_when >= TIMESTAMP '2014-12-01' THEN 9
            ELSE 8 END AS lineage_key
FROM priced_lines
