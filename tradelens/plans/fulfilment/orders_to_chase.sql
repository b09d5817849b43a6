SELECT order_id, customer_id, salesperson_person_id, expected_delivery_date
FROM sales_orders
WHERE order_date <= DATE '2017-01-01'
  AND (backorder_order_id IS NOT NULL OR picked_by_person_id IS NULL AND year(expected_delivery_date) < 2017)
