SELECT DISTINCT ON (city_id) city_id, city_name, state_province_id, valid_from
FROM current_cities AS opened
WHERE NOT EXISTS (
    FROM city_versions AS closing
    WHERE closing.city_id = opened.city_id AND closing.valid_from = opened.valid_from
      AND closing.valid_to > closing.valid_from AND year(closing.valid_to) < 9999
)
ORDER BY city_id, valid_to DESC, valid_from DESC, city_name DESC, state_province_id DESC
