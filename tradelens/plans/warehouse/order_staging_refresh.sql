SELECT row_number() OVER (ORDER BY order_id, stock_item_id, quantity, unit_price NULLS FIRST, tax_rate)
           AS staging_key,
       order_id, stock_item_id, quantity, unit_price, tax_rate,
       total_excluding_tax, tax_amount, total_including_tax, last_edited_when
FROM priced_lines
