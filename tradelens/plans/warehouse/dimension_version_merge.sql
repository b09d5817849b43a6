WITH versions AS (
    SELECT *, [city_id, customer_id, employee_id, stock_item_id]::VARCHAR AS member FROM dimension_keys
),
members AS (
    SELECT member, max(valid_from) AS newest, bool_or(year(valid_to) = 9999) AS is_open FROM versions GROUP BY ALL
),
changes AS (
    SELECT DISTINCT *, [city_id, customer_id, employee_id, stock_item_id]::VARCHAR AS member,
           if(is_deleted, 'deleted', to_json([member_name, member_detail])::VARCHAR) AS state
    FROM member_changes
    WHERE coalesce(city_id, customer_id, employee_id, stock_item_id) IS NOT NULL
),
effective AS (
    SELECT *
    FROM changes LEFT JOIN members USING (member)
    WHERE newest IS NULL OR changed_at >= newest
    QUALIFY state <> coalesce(lag(state) OVER (PARTITION BY member ORDER BY changed_at, change_id),
                              if(is_open, '[null,null]', 'deleted'))
),
ended AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY member ORDER BY changed_at, change_id) AS next_change FROM effective
)
SELECT dimension_key, city_id, customer_id, employee_id, stock_item_id,
       NULL::VARCHAR AS member_name, NULL::VARCHAR AS member_detail, valid_from,
       coalesce((SELECT min(changed_at) FROM effective WHERE member = versions.member AND year(valid_to) = 9999),
                valid_to) AS valid_to
FROM versions
UNION ALL
SELECT (SELECT coalesce(max(dimension_key), 0) FROM versions) + row_number() OVER (ORDER BY changed_at, change_id),
       city_id, customer_id, employee_id, stock_item_id, member_name, member_detail,
       changed_at, coalesce(next_change, TIMESTAMP '9999-12-31')
FROM ended
WHERE NOT is_deleted
