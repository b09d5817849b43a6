SELECT stock_item_id, member_name, value ->> '$' AS member_value,
       CASE json_type(value) WHEN 'NULL' THEN 0 WHEN 'VARCHAR' THEN 1 WHEN 'BOOLEAN' THEN 3
                             WHEN 'ARRAY' THEN 4 WHEN 'OBJECT' THEN 5 ELSE 2 END AS member_type
FROM (SELECT stock_item_id, entry.key AS member_name, entry.value FROM item_fields, json_each(fields) entry)
WHERE member_name IS NOT NULL
