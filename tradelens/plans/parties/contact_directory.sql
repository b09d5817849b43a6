WITH candidates AS (
    SELECT full_name, fax_number, phone_number, phone_number AS company_phone, fax_number AS company_fax
    FROM people
    WHERE is_employee
    UNION ALL
    SELECT p.full_name, p.fax_number, p.phone_number, c.phone_number, c.fax_number
    FROM companies c JOIN people p ON p.person_id = c.primary_contact_person_id
    UNION ALL
    SELECT p.full_name, p.fax_number, p.phone_number, c.phone_number, c.fax_number
    FROM companies c JOIN people p ON p.person_id = c.alternate_contact_person_id
)
SELECT *
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY lower(rtrim(full_name, ' ')), lower(rtrim(fax_number, ' ')), lower(rtrim(phone_number, ' ')),
                 lower(rtrim(company_phone, ' ')), lower(rtrim(company_fax, ' '))
    ORDER BY full_name, fax_number, phone_number, company_phone, company_fax
) = 1
