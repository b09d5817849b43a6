SELECT row_number() OVER (ORDER BY lower(country_name), country_id) AS country_key, countries.*
FROM country_spellings JOIN countries USING (country_id)
WHERE spelling IN (SELECT lower(rtrim(origin, ' ')) FROM item_origins)
