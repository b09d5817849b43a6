SELECT string_agg(
           '<row><years>' || order_year || '</years>'
           || array_to_string(
               [coalesce(format('<{0}>{1}</{0}>', replace(labels[n], ' ', ''), cells[n]), '')
                FOR n IN range(1, 11)], '')
           || '</row>',
           '' ORDER BY order_year, is_padding
       ) AS document
FROM overall_cells
