SELECT (row_number() OVER (ORDER BY delivery_count DESC, delivery_date))::INT AS day_rank, *
FROM (
    SELECT confirmed_delivery_time::DATE AS delivery_date, count(*) AS delivery_count
    FROM invoices
    WHERE confirmed_delivery_time IS NOT NULL
    GROUP BY ALL
)
QUALIFY day_rank <= 20
