SELECT company_id AS account_no, company_name AS ship_to, 'Goods inward' AS attention,
       delivery_address_line1 AS street, delivery_address_line2 AS unit, phone_number AS phone
FROM companies
