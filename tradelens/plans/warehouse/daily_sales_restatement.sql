SELECT order_date, count(*) AS order_count, sum(order_total) AS turnover
FROM order_totals
WHERE order_date IN (SELECT order_date FROM sales_orders WHERE year(last_edited_when) >= 2015)
GROUP BY ALL
