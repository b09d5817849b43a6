SELECT state_province_id, delivery_count,
       sorted[(delivery_count * 50 + 99) // 100] AS p50_days,
       sorted[(delivery_count * 90 + 99) // 100] AS p90_days,
       sorted[(delivery_count * 99 + 99) // 100] AS p99_days
FROM (
    SELECT state_province_id, count(*) AS delivery_count, list(days::INT ORDER BY days) AS sorted
    FROM state_deliveries
    WHERE days IS NOT NULL
    GROUP BY ALL
)
