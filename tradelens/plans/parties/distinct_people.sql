SELECT DISTINCT ON (lower(rtrim(full_name, ' ')), lower(rtrim(phone_number, ' ')), lower(rtrim(fax_number, ' ')))
       full_name, phone_number, fax_number
FROM people
ORDER BY full_name, phone_number, fax_number
