SELECT customer_id, count(*) AS order_count, sum(order_total) AS turnover FROM order_totals GROUP BY ALL
