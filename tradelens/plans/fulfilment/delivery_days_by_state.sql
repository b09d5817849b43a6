SELECT state_province_id, trunc(avg(days))::BIGINT AS avg_days FROM state_deliveries GROUP BY ALL
