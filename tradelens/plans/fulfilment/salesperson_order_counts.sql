SELECT salesperson_person_id, count(*) AS order_count,
       count(*) FILTER (picked_by_person_id IS NOT NULL) AS picked_count,
       count(*) FILTER (backorder_order_id IS NOT NULL) AS backordered_count
FROM sales_orders
GROUP BY ALL
