SELECT company_id AS customer_id, company_name AS customer_name,
       (SELECT max(order_date) FROM sales_orders o WHERE o.customer_id = company_id) AS last_order_date
FROM companies
WHERE NOT is_supplier
