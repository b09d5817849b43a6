WITH matches AS (
    SELECT l.quantity * l.unit_price::DECIMAL(38, 2) AS net, o.order_id, c.company_id,
           (SELECT count(*) FROM dimension_keys d WHERE d.city_id = c.delivery_city_id) AS cities,
           (SELECT count(*) FROM dimension_keys d WHERE d.customer_id = o.customer_id) AS customers,
           (SELECT count(*) FROM dimension_keys d WHERE d.stock_item_id = l.stock_item_id) AS items,
           (SELECT count(*) FROM dimension_keys d WHERE d.employee_id = o.salesperson_person_id) AS sellers,
           (SELECT count(*) FROM dimension_keys d WHERE d.customer_id = o.picked_by_person_id) AS pickers
    FROM order_lines l
    LEFT JOIN sales_orders o ON o.order_id = l.order_id
    LEFT JOIN companies c ON c.company_id = o.customer_id
)
SELECT CASE WHEN order_id IS NULL THEN 'no_order'
            WHEN company_id IS NULL THEN 'no_customer'
            WHEN cities = 0 THEN 'no_city_key'
            WHEN customers = 0 THEN 'no_customer_key'
            WHEN items = 0 THEN 'no_stock_item_key'
            WHEN sellers = 0 THEN 'no_salesperson_key'
            WHEN pickers = 0 THEN 'no_picker_key'
            WHEN yielded = 1 THEN 'loaded_once'
            ELSE 'multiplied' END AS outcome,
       count(*) AS line_count, sum(yielded)::BIGINT AS fact_rows, sum(net) AS net_amount
FROM (SELECT *, cities * customers * items * sellers * pickers AS yielded FROM matches)
GROUP BY ALL
