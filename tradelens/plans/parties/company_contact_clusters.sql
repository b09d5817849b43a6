WITH RECURSIVE contacts AS (
    SELECT company_id, unnest([primary_contact_person_id, alternate_contact_person_id]) AS person_id
    FROM companies
),
links AS (
    SELECT company_id AS a, min(company_id) OVER (PARTITION BY person_id) AS b
    FROM contacts
    WHERE person_id IS NOT NULL
),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached (company_id, label) AS (
    SELECT company_id, company_id FROM companies
    UNION
    SELECT b, label FROM reached JOIN both_ways ON a = company_id WHERE label < b
),
clusters AS (SELECT company_id, min(label) AS cluster_id FROM reached GROUP BY ALL)
SELECT company_id, cluster_id,
       count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       count(*) FILTER (is_supplier) OVER (PARTITION BY cluster_id) AS supplier_count
FROM clusters JOIN companies USING (company_id)
