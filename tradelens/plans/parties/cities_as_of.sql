SELECT as_of, city_id, city_name, state_province_id, valid_from
FROM generate_series(TIMESTAMP '2013-01-01', TIMESTAMP '2017-01-01', INTERVAL 1 YEAR) instants(as_of)
JOIN city_versions ON valid_from <= as_of AND as_of < valid_to
