SELECT order_date - days_ahead AS as_of_date, count(*) AS order_count,
       count(*) - count(picked_by_person_id) AS unpicked_count, count(backorder_order_id) AS backordered_count
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS days_ahead FROM sales_orders)
GROUP BY ALL
