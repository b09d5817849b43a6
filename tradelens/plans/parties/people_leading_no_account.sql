SELECT person_id, full_name
FROM people
WHERE NOT is_employee AND person_id NOT IN (SELECT primary_contact_person_id FROM companies)
