SELECT 'sales_orders' AS table_name, count(*) AS row_count, min(#1) AS first_id, max(#1) AS last_id
FROM sales_orders
UNION ALL SELECT 'order_lines', count(*), min(#1), max(#1) FROM order_lines
UNION ALL SELECT 'invoices', count(*), min(#1), max(#1) FROM invoices
UNION ALL SELECT 'invoice_lines', count(*), min(#1), max(#1) FROM invoice_lines
UNION ALL SELECT 'purchase_order_lines', count(*), min(#1), max(#1) FROM purchase_order_lines
UNION ALL SELECT 'purchase_documents', count(*), min(#1), max(#1) FROM purchase_documents
UNION ALL SELECT 'stock_items', count(*), min(#1), max(#1) FROM stock_items
UNION ALL SELECT 'companies', count(*), min(#1), max(#1) FROM companies
UNION ALL SELECT 'people', count(*), min(#1), max(#1) FROM people
UNION ALL SELECT 'city_versions', count(*), min(#1), max(#1) FROM city_versions
UNION ALL SELECT 'countries', count(*), min(#1), max(#1) FROM countries
UNION ALL SELECT 'dimension_keys', count(*), min(#1), max(#1) FROM dimension_keys
UNION ALL SELECT 'purchase_quantities', count(*), min(#1), max(#1) FROM purchase_quantities
UNION ALL SELECT 'order_line_revisions', count(*), min(#1), max(#1) FROM order_line_revisions
UNION ALL SELECT 'member_changes', count(*), min(#1), max(#1) FROM member_changes
