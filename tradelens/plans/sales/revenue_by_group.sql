SELECT stock_group_name, sum(quantity * unit_price::DECIMAL(38, 2)) AS amount_invoiced
FROM invoice_lines JOIN item_group_names USING (stock_item_id)
GROUP BY ALL
