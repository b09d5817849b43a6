SELECT customer_id, year(day)::INT AS year,
       sum(orders)::BIGINT AS order_count, sum(bills)::BIGINT AS invoice_count
FROM (
    SELECT customer_id, order_date AS day, 1 AS orders FROM sales_orders
    UNION ALL BY NAME
    SELECT customer_id, invoice_date AS day, 1 AS bills FROM invoices
)
GROUP BY ALL
