SELECT supplier_id,
       (sum(ordered_outers) FILTER (year(order_date) = 2013))::BIGINT AS y2013,
       (sum(ordered_outers) FILTER (year(order_date) = 2014))::BIGINT AS y2014,
       (sum(ordered_outers) FILTER (year(order_date) = 2015))::BIGINT AS y2015,
       (sum(ordered_outers) FILTER (year(order_date) = 2016))::BIGINT AS y2016,
       (sum(ordered_outers) FILTER (year(order_date) = 2017))::BIGINT AS y2017
FROM purchase_order_lines
GROUP BY ALL
