WITH ranged AS (
    SELECT if(json_type(fields, '$.Range') IN ('ARRAY', 'OBJECT'), NULL, fields ->> '$.Range') AS spelling, unit_price
    FROM item_fields
)
SELECT min(spelling) AS item_range, count(*) AS item_count,
       min(unit_price) AS lowest_price, max(unit_price) AS highest_price
FROM ranged
GROUP BY lower(rtrim(spelling, ' '))
