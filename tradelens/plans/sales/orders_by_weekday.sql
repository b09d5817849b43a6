SELECT weekday, count(order_id) AS order_count
FROM unnest(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun']) week(weekday)
LEFT JOIN sales_orders ON strftime(order_date, '%a') = weekday
GROUP BY ALL
