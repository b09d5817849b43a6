WITH links (link_name, row_count, filled_rows, orphans) AS (
    SELECT 'order_lines.order_id', count(*), count(order_id),
           list(order_id) FILTER (order_id IS NOT NULL
                AND order_id NOT IN (SELECT order_id FROM sales_orders))
    FROM order_lines
    UNION ALL
    SELECT 'order_lines.stock_item_id', count(*), count(stock_item_id),
           list(stock_item_id) FILTER (stock_item_id IS NOT NULL
                AND stock_item_id NOT IN (SELECT stock_item_id FROM stock_items))
    FROM order_lines
    UNION ALL
    SELECT 'sales_orders.customer_id', count(*), count(customer_id),
           list(customer_id) FILTER (customer_id IS NOT NULL
                AND customer_id NOT IN (SELECT company_id FROM companies))
    FROM sales_orders
    UNION ALL
    SELECT 'sales_orders.backorder_order_id', count(*), count(backorder_order_id),
           list(backorder_order_id) FILTER (backorder_order_id IS NOT NULL
                AND backorder_order_id NOT IN (SELECT order_id FROM sales_orders))
    FROM sales_orders
    UNION ALL
    SELECT 'sales_orders.picked_by_person_id', count(*), count(picked_by_person_id),
           list(picked_by_person_id) FILTER (picked_by_person_id IS NOT NULL
                AND picked_by_person_id NOT IN (SELECT person_id FROM people))
    FROM sales_orders
    UNION ALL
    SELECT 'invoices.order_id', count(*), count(order_id),
           list(order_id) FILTER (order_id IS NOT NULL
                AND order_id NOT IN (SELECT order_id FROM sales_orders))
    FROM invoices
    UNION ALL
    SELECT 'invoices.customer_id', count(*), count(customer_id),
           list(customer_id) FILTER (customer_id IS NOT NULL
                AND customer_id NOT IN (SELECT company_id FROM companies))
    FROM invoices
    UNION ALL
    SELECT 'invoice_lines.invoice_id', count(*), count(invoice_id),
           list(invoice_id) FILTER (invoice_id IS NOT NULL
                AND invoice_id NOT IN (SELECT invoice_id FROM invoices))
    FROM invoice_lines
    UNION ALL
    SELECT 'invoice_lines.stock_item_id', count(*), count(stock_item_id),
           list(stock_item_id) FILTER (stock_item_id IS NOT NULL
                AND stock_item_id NOT IN (SELECT stock_item_id FROM stock_items))
    FROM invoice_lines
    UNION ALL
    SELECT 'purchase_order_lines.stock_item_id', count(*), count(stock_item_id),
           list(stock_item_id) FILTER (stock_item_id IS NOT NULL
                AND stock_item_id NOT IN (SELECT stock_item_id FROM stock_items))
    FROM purchase_order_lines
    UNION ALL
    SELECT 'companies.primary_contact_person_id', count(*), count(primary_contact_person_id),
           list(primary_contact_person_id) FILTER (primary_contact_person_id IS NOT NULL
                AND primary_contact_person_id NOT IN (SELECT person_id FROM people))
    FROM companies
    UNION ALL
    SELECT 'companies.delivery_city_id', count(*), count(delivery_city_id),
           list(delivery_city_id) FILTER (delivery_city_id IS NOT NULL
                AND delivery_city_id NOT IN (SELECT city_id FROM current_cities))
    FROM companies
)
SELECT link_name, row_count, row_count - filled_rows AS null_rows,
       coalesce(len(orphans), 0) AS orphan_rows, coalesce(len(list_distinct(orphans)), 0) AS orphan_ids
FROM links
