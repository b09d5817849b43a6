SELECT customer_id AS company_id FROM sales_orders WHERE year(order_date) = 2016
UNION
SELECT customer_id FROM invoices WHERE year(invoice_date) = 2016
UNION
SELECT supplier_id FROM purchase_order_lines WHERE year(order_date) = 2016
