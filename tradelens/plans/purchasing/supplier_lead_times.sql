SELECT supplier_id, trunc(avg(lead_time_days))::BIGINT AS avg_lead_days FROM stock_items GROUP BY ALL
