SELECT *, (rank() OVER (PARTITION BY state_province_id, order_year ORDER BY units_sold DESC))::INT AS item_rank
FROM (
    SELECT state_province_id, year(order_date)::INT AS order_year, stock_item_id,
           sum(quantity)::BIGINT AS units_sold
    FROM sold_lines
    JOIN companies ON company_id = customer_id
    JOIN current_cities ON city_id = delivery_city_id
    GROUP BY ALL
)
QUALIFY item_rank <= 3
