SELECT person_id, full_name, phone_number, NULL::BIGINT AS company_id FROM people WHERE is_employee
UNION ALL
SELECT person_id, full_name, people.phone_number, company_id
FROM companies JOIN people ON person_id = primary_contact_person_id
