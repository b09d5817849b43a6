-- Terms that the pivot statements share.
WITH yearly_units AS (
    SELECT year(order_date)::INT AS order_year, sum(quantity)::BIGINT AS units_sold
    FROM sold_lines SEMI JOIN stock_items USING (stock_item_id)
    WHERE year(order_date) BETWEEN 2013 AND 2017
    GROUP BY ALL
),
listed_groups AS (
    -- The stock groups that get a column, in column order, and the group names in use.
    SELECT ['Airline Novelties', 'Clothing', 'Computing Novelties', 'Furry Footwear', 'Mugs', 'Novelty Items',
            'Packaging Materials', 'Toys', 'T-Shirts', 'USB Novelties'] AS labels,
           list(DISTINCT stock_group_name) AS in_use
    FROM item_group_names
),
overall_cells AS (
    SELECT order_year, labels, cells, bool_or(is_padding) AS is_padding
    FROM (
        SELECT order_year, labels, [if(list_contains(in_use, name), units_sold, NULL) FOR name IN labels] AS cells,
               false AS is_padding
        FROM (SELECT *, (SELECT labels FROM listed_groups) AS labels, (SELECT in_use FROM listed_groups) AS in_use
              FROM yearly_units)
        UNION ALL
        SELECT 2017, labels, [0 FOR name IN labels], true FROM listed_groups
    )
    GROUP BY ALL
)
