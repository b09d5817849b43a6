SELECT person_id, full_name, count(DISTINCT order_id) AS order_count
FROM (SELECT order_id, unnest([salesperson_person_id, picked_by_person_id]) AS person_id FROM sales_orders)
JOIN people USING (person_id)
GROUP BY ALL
