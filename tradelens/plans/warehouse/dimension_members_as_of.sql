SELECT *
FROM (
    SELECT dimension_key, unnest(['city', 'customer', 'employee', 'stock_item']) AS dimension_name,
           unnest([city_id, customer_id, employee_id, stock_item_id]) AS business_id
    FROM dimension_keys
    WHERE valid_from <= TIMESTAMP '2015-01-01' AND TIMESTAMP '2015-01-01' < valid_to
)
WHERE business_id IS NOT NULL
