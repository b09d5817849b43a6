SELECT order_date + lead_time_days AS due_date, count(*) AS line_count, sum(ordered_outers)::BIGINT AS outers_due
FROM purchase_order_lines JOIN stock_items USING (stock_item_id)
GROUP BY ALL
