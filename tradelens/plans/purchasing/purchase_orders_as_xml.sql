SELECT supplier_id, order_date, purchase_order_id, count(*) AS row_count,
       string_agg(
           concat('<row><stock_item_id>', stock_item_id, '</stock_item_id>',
                  '<ordered_outers>', ordered_outers, '</ordered_outers><description>',
                  description.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;'),
                  '</description></row>'),
           '' ORDER BY stock_item_id, ordered_outers, description
       ) AS document
FROM purchase_order_lines
GROUP BY ALL
