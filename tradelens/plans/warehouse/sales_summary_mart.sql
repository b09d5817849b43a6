WITH facts AS (
    SELECT *, year(order_date)::INT AS order_year,
           (SELECT min(state_province_id) FROM companies JOIN current_cities ON city_id = delivery_city_id
            WHERE company_id = customer_id) AS state_province_id
    FROM sold_lines
),
grouped AS (
    SELECT facts.*, stock_group_id, 0 AS groups_pooled FROM facts LEFT JOIN item_group_ids USING (stock_item_id)
    UNION ALL
    SELECT *, NULL, 1 FROM facts
)
SELECT (2 * grouping(order_year, state_province_id) + groups_pooled)::INT AS summary_level,
       order_year, state_province_id, stock_group_id, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       sum(quantity)::BIGINT AS units_sold, sum(quantity * unit_price::DECIMAL(38, 2)) AS net_amount
FROM grouped
GROUP BY groups_pooled, stock_group_id, CUBE (order_year, state_province_id)
