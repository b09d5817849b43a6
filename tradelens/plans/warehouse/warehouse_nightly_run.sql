WITH item_countries AS (
    SELECT stock_item_id, min(country_id) AS country_id
    FROM item_origins JOIN country_spellings ON spelling = lower(rtrim(origin, ' '))
    GROUP BY ALL
)
SELECT country_id, country_name, year(order_date)::INT AS order_year, count(*) AS line_count,
       sum(quantity)::BIGINT AS units_sold, sum(total_excluding_tax) AS net_amount,
       sum(tax_amount) AS tax_amount
FROM priced_lines LEFT JOIN item_countries USING (stock_item_id) LEFT JOIN countries USING (country_id)
GROUP BY ALL
