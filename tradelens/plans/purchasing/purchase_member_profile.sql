SELECT member_name, member_type, count(*) AS record_count, count(DISTINCT document_id) AS document_count,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM purchase_members
GROUP BY ALL
