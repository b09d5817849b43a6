SELECT '[' || string_agg(
           '{"years":' || order_year
           || array_to_string([coalesce(',"' || labels[n] || '":' || cells[n], '') FOR n IN range(1, 11)], '')
           || '}',
           ',' ORDER BY order_year, is_padding
       ) || ']' AS document
FROM overall_cells
