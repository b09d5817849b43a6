SELECT length(rtrim(description, ' '))::INT AS description_length, count(*) AS line_count
FROM purchase_order_lines
GROUP BY ALL
