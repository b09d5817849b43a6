SELECT date_trunc('month', order_date)::DATE AS month_start, tax_rate,
       sum(total_excluding_tax) AS total_excluding_tax, sum(tax_amount) AS tax_amount,
       sum(total_including_tax) AS total_including_tax
FROM priced_lines
GROUP BY ALL
