SELECT order_id, order_date, stock_item_id, quantity, unit_price,
       (SELECT arg_max(dimension_key, (valid_from, dimension_key)) FROM dimension_keys d
        WHERE d.city_id = c.delivery_city_id AND valid_from <= order_date AND order_date < valid_to)
           AS city_key,
       (SELECT arg_max(dimension_key, (valid_from, dimension_key)) FROM dimension_keys d
        WHERE d.customer_id = l.customer_id AND valid_from <= order_date AND order_date < valid_to)
           AS customer_key,
       (SELECT arg_max(dimension_key, (valid_from, dimension_key)) FROM dimension_keys d
        WHERE d.stock_item_id = l.stock_item_id AND valid_from <= order_date AND order_date < valid_to)
           AS stock_item_key,
       (SELECT arg_max(dimension_key, (valid_from, dimension_key)) FROM dimension_keys d
        WHERE d.employee_id = l.salesperson_person_id AND valid_from <= order_date AND order_date < valid_to)
           AS salesperson_key,
       (SELECT arg_max(dimension_key, (valid_from, dimension_key)) FROM dimension_keys d
        WHERE d.employee_id = l.picked_by_person_id AND valid_from <= order_date AND order_date < valid_to)
           AS picker_key
FROM sold_lines l LEFT JOIN companies c ON c.company_id = l.customer_id
