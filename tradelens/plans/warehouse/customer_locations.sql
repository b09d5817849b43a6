SELECT company_id AS customer_id, company_name AS customer_name, city_name, state_province_name
FROM companies
LEFT JOIN (
    SELECT DISTINCT ON (city_id) *
    FROM city_versions
    ORDER BY city_id, valid_to DESC, valid_from DESC, city_name DESC, state_province_name DESC
) ON city_id = delivery_city_id
WHERE NOT is_supplier
