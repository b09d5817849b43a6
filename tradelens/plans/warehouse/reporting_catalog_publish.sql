WITH grid AS (
    SELECT *, reading_no = 2 OR order_year < 2016 AS is_stored
    FROM (VALUES (1), (2)) AS readings (reading_no),
         (VALUES (2013), (2014), (2015), (2016), (2017)) AS years (order_year),
         (SELECT DISTINCT stock_group_name FROM item_group_names)
)
SELECT reading_no, order_year, stock_group_name,
       (SELECT coalesce(sum(quantity), 0)::BIGINT FROM sold_lines JOIN item_group_names AS link USING (stock_item_id)
        WHERE is_stored AND year(order_date) = order_year AND link.stock_group_name = grid.stock_group_name)
           AS units_sold,
       (SELECT coalesce(sum(order_total), 0) FROM order_totals WHERE is_stored AND year(order_date) = order_year)
           AS year_total
FROM grid
