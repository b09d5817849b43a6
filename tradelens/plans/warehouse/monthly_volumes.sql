SELECT source_table, date_trunc('month', day)::TIMESTAMP AS period_start, count(*)::DECIMAL(20, 0) AS row_count
FROM (
    SELECT 'sales_orders' AS source_table, order_date AS day FROM sales_orders
    UNION ALL SELECT 'invoices', invoice_date FROM invoices
    UNION ALL SELECT 'purchase_order_lines', order_date FROM purchase_order_lines
)
GROUP BY ALL
