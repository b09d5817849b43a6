SELECT full_name, person_id, phone_number FROM people ORDER BY lower(rtrim(full_name, ' ')), person_id
