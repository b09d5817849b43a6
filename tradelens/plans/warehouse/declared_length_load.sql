WITH offered AS (
    SELECT ['description', 'package_type_name'] AS names, [100, 50] AS limits, [description, package_type_name] AS texts
    FROM order_lines
    UNION ALL
    SELECT ['item_range', 'shelf_life'], [255, 255],
           [if(json_type(fields, path) IN ('ARRAY', 'OBJECT'), NULL, fields ->> path)
            FOR path IN ['$.Range', '$.ShelfLife']]
    FROM item_fields
),
measured AS (
    SELECT *,
           [length(regexp_replace(rtrim(text, ' '), '[\x{10000}-\x{10FFFF}]', '..', 'g')) FOR text IN texts] AS lengths
    FROM offered
),
cells AS (
    SELECT unnest(names) AS column_name, unnest(limits) AS declared_length, unnest(lengths) AS needed,
           coalesce(lengths[1] > limits[1] OR lengths[2] > limits[2], false) AS is_set_aside
    FROM measured
)
SELECT column_name, declared_length, max(needed)::INT AS longest_length,
       count(*) FILTER (needed > declared_length) AS overlong_rows,
       count(*) FILTER (NOT is_set_aside) AS stored_rows, count(*) FILTER (is_set_aside) AS quarantined_rows
FROM cells
GROUP BY ALL
