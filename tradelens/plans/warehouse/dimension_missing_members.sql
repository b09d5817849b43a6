WITH needed (dimension_name, business_id) AS (
    SELECT 'city', delivery_city_id FROM companies JOIN sales_orders ON customer_id = company_id
    UNION SELECT 'customer', customer_id FROM sales_orders
    UNION SELECT 'employee', unnest([salesperson_person_id, picked_by_person_id]) FROM sales_orders
    UNION SELECT 'stock_item', stock_item_id FROM order_lines
),
missing AS (
    SELECT * FROM needed WHERE business_id IS NOT NULL
    EXCEPT
    SELECT unnest(['city', 'customer', 'employee', 'stock_item']),
           unnest([city_id, customer_id, employee_id, stock_item_id])
    FROM dimension_keys
)
SELECT (SELECT coalesce(max(dimension_key), 0) FROM dimension_keys)
           + row_number() OVER (ORDER BY dimension_name, business_id) AS dimension_key,
       dimension_name, business_id
FROM missing
