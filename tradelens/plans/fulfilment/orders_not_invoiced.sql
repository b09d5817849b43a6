SELECT order_id, customer_id, order_date,
       o.order_id NOT IN (SELECT i.order_id FROM invoices i) AS absent_from_all,
       o.order_id NOT IN (SELECT i.order_id FROM invoices i WHERE i.customer_id = o.customer_id)
           AS absent_from_customer
FROM sales_orders o ANTI JOIN invoices USING (order_id)
