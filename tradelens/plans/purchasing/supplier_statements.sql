WITH numbered AS (
    SELECT *,
           (row_number() OVER (PARTITION BY supplier_id, date_trunc('month', order_date)
                               ORDER BY order_date, purchase_order_id, stock_item_id, ordered_outers) - 1) // 50000
               AS part_no
    FROM purchase_order_lines
),
purchase_orders AS (
    SELECT supplier_id, part_no, order_date, purchase_order_id,
           list(struct_pack(stock_item_id, ordered_outers) ORDER BY stock_item_id, ordered_outers) AS lines
    FROM numbered
    GROUP BY ALL
)
SELECT supplier_id, date_trunc('month', order_date)::DATE AS month_start, part_no, count(*) AS row_count,
       to_json(list(struct_pack(purchase_order_id, order_date, lines) ORDER BY order_date, purchase_order_id))::VARCHAR
           AS document
FROM purchase_orders
GROUP BY ALL
