SELECT unnest((SELECT list(DISTINCT stock_group_name) FROM item_group_names)) AS stock_group_name,
       order_year, units_sold
FROM yearly_units
