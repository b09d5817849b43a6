WITH lots AS (
    SELECT stock_item_id, purchase_order_id, order_date AS purchase_date,
           sum(ordered_outers::BIGINT * quantity_per_outer) AS size,
           sum(size) OVER (PARTITION BY stock_item_id ORDER BY order_date, purchase_order_id) AS last_unit
    FROM purchase_order_lines JOIN stock_items USING (stock_item_id)
    GROUP BY stock_item_id, purchase_order_id, order_date
    HAVING size > 0
),
demands AS (
    SELECT stock_item_id, order_id, order_date AS sale_date, sum(quantity) AS size,
           sum(size) OVER (PARTITION BY stock_item_id ORDER BY order_date, order_id) AS last_unit
    FROM sold_lines SEMI JOIN stock_items USING (stock_item_id)
    GROUP BY stock_item_id, order_id, order_date
    HAVING size > 0
),
shares AS (
    SELECT stock_item_id, purchase_order_id, purchase_date, order_id, sale_date,
           least(l.last_unit, d.last_unit) - greatest(l.last_unit - l.size, d.last_unit - d.size) AS units
    FROM lots l JOIN demands d USING (stock_item_id)
    UNION ALL
    SELECT stock_item_id, purchase_order_id, purchase_date, NULL, NULL,
           least(size, last_unit - (SELECT coalesce(sum(size), 0) FROM demands WHERE stock_item_id = l.stock_item_id))
    FROM lots l
    UNION ALL
    SELECT stock_item_id, NULL, NULL, order_id, sale_date,
           least(size, last_unit - (SELECT coalesce(sum(size), 0) FROM lots WHERE stock_item_id = d.stock_item_id))
    FROM demands d
)
SELECT * REPLACE (units::BIGINT AS units), (sale_date - purchase_date)::INT AS days_in_stock
FROM shares
WHERE units > 0
