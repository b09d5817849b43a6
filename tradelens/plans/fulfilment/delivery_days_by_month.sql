SELECT state_province_id, month(order_date)::INT AS order_month, trunc(avg(days))::BIGINT AS avg_days
FROM state_deliveries
GROUP BY ALL
ORDER BY ALL
