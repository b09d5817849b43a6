SELECT state_province_id, count(*) AS delivery_count, sum(days)::BIGINT AS total_days,
       trunc(avg(days))::BIGINT AS avg_days
FROM state_deliveries
WHERE days IS NOT NULL
GROUP BY ALL
