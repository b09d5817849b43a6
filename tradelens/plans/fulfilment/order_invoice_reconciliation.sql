WITH ordered AS (
    SELECT order_id, stock_item_id, sum(quantity)::BIGINT AS ordered_quantity FROM order_lines GROUP BY ALL
),
invoiced AS (
    SELECT order_id, stock_item_id, sum(quantity)::BIGINT AS invoiced_quantity
    FROM invoice_lines JOIN invoices USING (invoice_id)
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
SELECT order_id, stock_item_id, ordered_quantity, invoiced_quantity,
       CASE WHEN invoiced_quantity IS NULL THEN 'not_invoiced'
            WHEN ordered_quantity IS NULL THEN 'not_ordered'
            WHEN invoiced_quantity < ordered_quantity THEN 'under'
            ELSE 'over' END AS mismatch
FROM ordered FULL JOIN invoiced USING (order_id, stock_item_id)
WHERE ordered_quantity IS DISTINCT FROM invoiced_quantity
