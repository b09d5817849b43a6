SELECT DISTINCT stock_group_name,
       (SELECT units_sold FROM yearly_units WHERE order_year = 2013) AS y2013,
       (SELECT units_sold FROM yearly_units WHERE order_year = 2014) AS y2014,
       (SELECT units_sold FROM yearly_units WHERE order_year = 2015) AS y2015,
       (SELECT units_sold FROM yearly_units WHERE order_year = 2016) AS y2016,
       0::BIGINT AS y2017
FROM item_group_names
WHERE EXISTS (FROM yearly_units)
