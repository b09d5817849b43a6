SELECT row_number() OVER (ORDER BY lower(rtrim(company_name, ' ')) NULLS FIRST, order_date, order_id) AS row_no,
       company_name AS customer_name, order_date, order_id, customer_id
FROM sales_orders LEFT JOIN companies ON company_id = customer_id
