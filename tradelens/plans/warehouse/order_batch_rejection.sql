WITH RECURSIVE feeds AS (
    SELECT 1 AS feed, order_id FROM sales_orders WHERE year(order_date) < 2015
    UNION ALL SELECT 2, order_id FROM sales_orders WHERE year(last_edited_when) = 2015
    UNION ALL SELECT 3, order_id FROM sales_orders WHERE year(order_date) = 2015
    UNION ALL SELECT 4, order_id FROM invoices WHERE year(invoice_date) > 2015
    UNION ALL SELECT unnest([5, 6]), order_id FROM sales_orders WHERE year(order_date) > 2015
),
feed_keys AS (SELECT feed, order_id, count(*) AS copies FROM feeds GROUP BY ALL),
turns (batch_no, stored_feeds) AS (
    SELECT 1, []::INT[]
    UNION ALL
    SELECT batch_no + 1,
           if(EXISTS (
               FROM feed_keys offered
               WHERE offered.feed = batch_no AND (order_id IS NULL OR copies > 1 OR order_id IN (
                   SELECT order_id FROM feed_keys held WHERE list_contains(stored_feeds, held.feed)))
           ), stored_feeds, list_append(stored_feeds, batch_no))
    FROM turns
    WHERE batch_no <= 6
)
SELECT turn.batch_no,
       (SELECT count(*) FROM feeds WHERE feed = turn.batch_no) AS batch_rows,
       (SELECT count(*) FROM feeds WHERE feed = turn.batch_no AND order_id IS NULL) AS null_key_rows,
       (SELECT count(order_id) FROM feed_keys WHERE feed = turn.batch_no AND copies > 1) AS repeated_keys,
       (SELECT count(*) FROM feed_keys offered JOIN feed_keys held USING (order_id)
        WHERE offered.feed = turn.batch_no AND list_contains(turn.stored_feeds, held.feed)) AS stored_keys,
       list_contains(next_turn.stored_feeds, turn.batch_no) AS accepted,
       (SELECT count(*) FROM feeds WHERE list_contains(next_turn.stored_feeds, feed)) AS table_rows
FROM turns turn JOIN turns next_turn ON next_turn.batch_no = turn.batch_no + 1
