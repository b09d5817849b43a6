-- Terms that every statement may use.
WITH current_cities AS (
    SELECT * FROM city_versions WHERE year(valid_to) = 9999
),
sold_lines AS (
    SELECT * FROM order_lines JOIN sales_orders USING (order_id)
),
priced_lines AS (
    SELECT * EXCLUDE (net),
           net::DECIMAL(18, 2) AS total_excluding_tax,
           round(net * tax_rate * 0.01, 2)::DECIMAL(18, 2) AS tax_amount,
           round(net + net * tax_rate * 0.01, 2)::DECIMAL(18, 2) AS total_including_tax
    FROM (SELECT *, quantity * unit_price::DECIMAL(38, 2) AS net FROM sold_lines)
),
order_totals AS (
    SELECT order_id, order_date, sum(quantity * unit_price::DECIMAL(38, 2)) AS order_total, customer_id
    FROM sold_lines
    GROUP BY ALL
),
item_fields AS (
    SELECT *, CASE WHEN json_valid(custom_fields) THEN custom_fields END AS fields FROM stock_items
),
item_origins AS (
    SELECT *,
           CASE WHEN json_type(fields, '$.CountryOfManufacture') NOT IN ('ARRAY', 'OBJECT')
                THEN json_extract_string(fields, '$.CountryOfManufacture') END AS origin
    FROM item_fields
),
item_group_ids AS (
    SELECT DISTINCT stock_item_id, link.stock_group_id AS stock_group_id
    FROM (SELECT stock_item_id, unnest(stock_groups) AS link FROM stock_items)
    WHERE link.stock_group_id IS NOT NULL
),
item_group_names AS (
    SELECT DISTINCT stock_item_id, link.stock_group_name AS stock_group_name
    FROM (SELECT stock_item_id, unnest(stock_groups) AS link FROM stock_items)
    WHERE link.stock_group_name IS NOT NULL
),
state_deliveries AS (
    SELECT city.state_province_id, o.order_date,
           date_diff('day', o.order_date, i.confirmed_delivery_time::DATE) AS days
    FROM invoices i
    JOIN sales_orders o USING (order_id)
    JOIN companies billed ON billed.company_id = i.customer_id
    JOIN current_cities city ON city.city_id = billed.delivery_city_id
),
parsed_documents AS (
    SELECT document_id, sent_at,
           CASE WHEN json_type(body, '$.PurchaseOrders') = 'ARRAY'
                THEN json_extract(body, '$.PurchaseOrders[*]') END AS records
    FROM (SELECT DISTINCT document_id, sent_at, CASE WHEN json_valid(payload) THEN payload END AS body
          FROM purchase_documents)
),
purchase_records AS (
    SELECT document_id, sent_at, (generate_subscripts(records, 1) - 1)::INT AS record_index,
           unnest(records) AS record
    FROM parsed_documents
)
