SELECT * REPLACE (trunc(order_total)::BIGINT AS order_total)
FROM order_totals
WHERE order_date IN ('2015-01-01', '2015-01-02', '2016-06-17', '2016-09-03', '2014-04-11')
