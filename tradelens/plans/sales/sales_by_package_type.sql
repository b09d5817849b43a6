SELECT min(package_type_name) AS package_type_name, sum(quantity)::BIGINT AS units_sold,
       sum(quantity * unit_price::DECIMAL(38, 2)) AS net_amount
FROM order_lines
GROUP BY lower(rtrim(order_lines.package_type_name, ' '))
