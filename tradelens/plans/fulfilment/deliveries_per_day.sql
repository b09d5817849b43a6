SELECT confirmed_delivery_time::DATE AS delivery_date, count(*) AS delivery_count
FROM invoices
WHERE confirmed_delivery_time IS NOT NULL
GROUP BY ALL
