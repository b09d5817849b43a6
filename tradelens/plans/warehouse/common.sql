-- Terms that the warehouse statements share.
WITH country_spellings AS (
    SELECT country_id, lower(rtrim(country_name, ' ')) AS spelling FROM countries
    UNION
    SELECT country_id, lower(rtrim(iso_alpha3_code, ' ')) FROM countries
)
