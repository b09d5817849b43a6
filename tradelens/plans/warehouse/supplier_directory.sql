SELECT company_id, company_name, phone_number, fax_number FROM companies WHERE is_supplier
