WITH past AS (
    SELECT DISTINCT ON (city_id) *
    FROM city_versions
    WHERE valid_from <= TIMESTAMP '2015-01-01' AND TIMESTAMP '2015-01-01' < valid_to
    ORDER BY city_id, valid_from DESC, city_name DESC, state_province_id DESC
),
today AS (
    SELECT DISTINCT ON (city_id) *
    FROM current_cities
    ORDER BY city_id, valid_from DESC, city_name DESC, state_province_id DESC
)
SELECT city_id,
       CASE WHEN past.city_id IS NULL THEN 'insert'
            WHEN today.city_id IS NULL THEN 'delete'
            WHEN past.city_name <> today.city_name THEN 'update'
            WHEN past.state_province_id <> today.state_province_id THEN 'update'
            ELSE 'unchanged' END AS change_type,
       past.city_name AS old_city_name, today.city_name, today.state_province_id
FROM past FULL JOIN today USING (city_id)
