SELECT company_id AS customer_id, company_name AS customer_name
FROM companies
WHERE company_id IN (
    SELECT customer_id FROM sales_orders WHERE order_date < DATE '2016-01-01'
    EXCEPT
    SELECT customer_id FROM sales_orders WHERE order_date >= DATE '2016-01-01'
)
