-- uses: stored_events, stored_orders
WITH dormant AS (
    SELECT user_id, max(seen_at) AS last_seen
    FROM (
        SELECT user_id, seen_at FROM stored_events
        UNION ALL
        SELECT user_id, order_time FROM stored_orders
    )
    WHERE user_id != 'erased'
    GROUP BY user_id
    HAVING last_seen < TIMESTAMP '2025-06-02'
)
SELECT
    *,
    (SELECT count(*) FROM user_events e WHERE e.user_id = d.user_id) AS events_removed,
    (SELECT count(*) FROM stored_event_counts c WHERE c.user_id = d.user_id) AS counts_removed,
    (SELECT count(*) FROM purchases p WHERE p.user_id = d.user_id) AS orders_masked
FROM dormant d
