SELECT company_name
FROM companies c
WHERE NOT is_supplier AND EXISTS (
    FROM people p
    WHERE p.person_id = c.primary_contact_person_id
      AND lower(rtrim(p.phone_number, ' ')) = lower(rtrim(c.phone_number, ' '))
)
