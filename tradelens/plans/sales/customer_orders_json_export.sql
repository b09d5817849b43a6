SELECT customer_id, date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count,
       '[' || string_agg(
           concat('{"order_id":', order_id,
                  ',"order_date":"', order_date, '"',
                  ',"expected_delivery_date":"', expected_delivery_date, '"',
                  ',"backorder_order_id":' || backorder_order_id,
                  ',"picked_by_person_id":' || picked_by_person_id, '}'),
           ',' ORDER BY order_date, order_id
       ) || ']' AS document
FROM sales_orders
GROUP BY ALL
