SELECT purchase_order_id,
       if(count(DISTINCT line.supplier_id) = 1, min(line.supplier_id), NULL) AS supplier_id,
       if(count(DISTINCT line.order_date) = 1, min(line.order_date), NULL) AS order_date,
       count(*) AS line_count,
       count(DISTINCT (line.supplier_id, line.order_date)) = 1 AS accepted
FROM purchase_order_lines AS line
GROUP BY purchase_order_id
