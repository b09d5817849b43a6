"""DDL schemas of the source tables."""

SOURCE_SCHEMAS = {
    "sales_orders": """
        order_id bigint, customer_id bigint, order_date date, expected_delivery_date date,
        backorder_order_id bigint, salesperson_person_id bigint, picked_by_person_id bigint,
        last_edited_when timestamp_ntz""",
    "order_lines": """
        order_id bigint, stock_item_id bigint, description string, package_type_name string,
        quantity int, unit_price decimal(18,2), tax_rate decimal(18,3)""",
    "invoices": """
        invoice_id bigint, order_id bigint, customer_id bigint, contact_person_id bigint,
        invoice_date date, confirmed_delivery_time timestamp_ntz, delivery_instructions string""",
    "invoice_lines": """
        invoice_line_id bigint, invoice_id bigint, stock_item_id bigint, quantity int,
        unit_price decimal(18,2)""",
    "purchase_order_lines": """
        purchase_order_id bigint, supplier_id bigint, order_date date, stock_item_id bigint,
        ordered_outers int, description string""",
    "purchase_documents": "document_id bigint, sent_at timestamp_ntz, payload string",
    "stock_items": """
        stock_item_id bigint, stock_item_name string, supplier_id bigint, color_id bigint,
        unit_package_id bigint, outer_package_id bigint, brand string, item_size string,
        lead_time_days int, quantity_per_outer int, is_chiller_stock boolean, barcode string,
        tax_rate decimal(18,3), unit_price decimal(18,2), recommended_retail_price decimal(18,2),
        typical_weight_per_unit decimal(18,3), marketing_comments string, internal_comments string,
        custom_fields string, stock_groups array<struct<stock_group_id: bigint, stock_group_name: string>>""",
    "companies": """
        company_id bigint, is_supplier boolean, company_name string, phone_number string, fax_number string,
        primary_contact_person_id bigint, alternate_contact_person_id bigint, delivery_city_id bigint,
        postal_city_id bigint, delivery_address_line1 string, delivery_address_line2 string""",
    "people": """
        person_id bigint, full_name string, phone_number string, fax_number string, is_employee boolean""",
    "city_versions": """
        city_id bigint, city_name string, state_province_id bigint, state_province_name string,
        country_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz""",
    "countries": """
        country_id bigint, country_name string, formal_name string, iso_alpha3_code string,
        iso_numeric_code int, country_type string, latest_recorded_population bigint,
        continent_name string, region_name string, subregion_name string, border binary""",
    "dimension_keys": """
        dimension_key bigint, city_id bigint, customer_id bigint, employee_id bigint, stock_item_id bigint,
        valid_from timestamp_ntz, valid_to timestamp_ntz""",
    "purchase_quantities": "document_id bigint, record_index int, ordered_outers int",
    "order_line_revisions": """
        revision_line_id bigint, order_id bigint, revision_no int, received_at timestamp_ntz, is_withdrawn boolean,
        stock_item_id bigint, quantity int, unit_price decimal(18,2), tax_rate decimal(18,3)""",
    "member_changes": """
        change_id bigint, changed_at timestamp_ntz, city_id bigint, customer_id bigint, employee_id bigint,
        stock_item_id bigint, is_deleted boolean, member_name string, member_detail string""",
}
