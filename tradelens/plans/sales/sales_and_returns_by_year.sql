SELECT year(order_date)::INT AS order_year,
       CASE sign(total_excluding_tax) WHEN 1 THEN 'sale' WHEN -1 THEN 'return' WHEN 0 THEN 'void'
                                      ELSE 'unpriced' END AS line_kind,
       count(*) AS line_count, sum(quantity)::BIGINT AS units
FROM priced_lines
GROUP BY ALL
