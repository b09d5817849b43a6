-- Walks backwards from the orders where a chain ends. Whatever that never reaches is caught in a loop.
WITH RECURSIVE chains (order_id, chain_status, final_order_id, final_date, hops) AS (
    SELECT order_id, if(backorder_order_id IS NULL, 'complete', 'broken'), order_id, order_date, 0
    FROM sales_orders
    WHERE backorder_order_id IS NULL OR backorder_order_id NOT IN (SELECT order_id FROM sales_orders)
    UNION ALL
    SELECT o.order_id, chain_status, final_order_id, final_date, hops + 1
    FROM chains JOIN sales_orders o ON o.backorder_order_id = chains.order_id
)
SELECT order_id, coalesce(chain_status, 'loop') AS chain_status, final_order_id, hops,
       (final_date - order_date)::INT AS days_to_final
FROM sales_orders LEFT JOIN chains USING (order_id)
