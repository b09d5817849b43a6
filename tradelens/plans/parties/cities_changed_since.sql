SELECT city_id, min(city_name) AS city_name, valid_from
FROM current_cities today
WHERE NOT EXISTS (
    FROM city_versions past
    WHERE past.valid_from <= TIMESTAMP '2015-01-01' AND TIMESTAMP '2015-01-01' < past.valid_to
      AND past.city_id = today.city_id
      AND past.valid_from = today.valid_from
      AND lower(rtrim(past.city_name, ' ')) = lower(rtrim(today.city_name, ' '))
)
GROUP BY city_id, lower(rtrim(city_name, ' ')), valid_from
