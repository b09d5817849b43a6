WITH roles AS (
    SELECT company_id, is_supplier, primary_contact_person_id AS person_id, 'primary' AS kind FROM companies
    UNION ALL
    SELECT company_id, is_supplier, alternate_contact_person_id, 'alternate' FROM companies
)
SELECT company_id, person_id, if(count(*) = 2, 'both', min(kind)) AS contact_role, is_supplier, full_name
FROM roles JOIN people USING (person_id)
GROUP BY company_id, person_id, is_supplier, full_name
