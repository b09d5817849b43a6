SELECT order_id, count(*) AS line_count,
       string_agg(
           concat('<row><stock_item_id>', stock_item_id, '</stock_item_id><description>',
                  description.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;'),
                  '</description><quantity>', quantity, '</quantity>',
                  '<unit_price>' || unit_price || '</unit_price>', '</row>'),
           '' ORDER BY stock_item_id, description, quantity, unit_price NULLS FIRST
       ) AS document
FROM order_lines
GROUP BY ALL
