SELECT city.dimension_key AS city_key, buyer.dimension_key AS customer_key,
       item.dimension_key AS stock_item_key, order_date AS order_date_key,
       expected_delivery_date AS picked_date_key, seller.dimension_key AS salesperson_key,
       picker.dimension_key AS picker_key, order_id, backorder_order_id, description, package_type_name,
       quantity, unit_price, tax_rate, total_excluding_tax, tax_amount, total_including_tax, 8 AS lineage_key
FROM priced_lines l
JOIN companies ON company_id = l.customer_id
JOIN dimension_keys city ON city.city_id = delivery_city_id
JOIN dimension_keys buyer ON buyer.customer_id = l.customer_id
JOIN dimension_keys item ON item.stock_item_id = l.stock_item_id
JOIN dimension_keys seller ON seller.employee_id = salesperson_person_id
JOIN dimension_keys picker ON picker.customer_id = picked_by_person_id
