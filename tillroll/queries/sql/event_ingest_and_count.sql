-- uses: sent_events
WITH recount AS (
    SELECT user_id, event_name, count(*) AS event_count
    FROM (
        SELECT user_id, event_name FROM user_events
        UNION ALL
        SELECT user_id, event_name FROM sent_events WHERE parseable
    )
    GROUP BY ALL
)
SELECT * FROM recount
UNION ALL
SELECT s.*
FROM stored_event_counts s
ANTI JOIN recount r
    ON r.user_id IS NOT DISTINCT FROM s.user_id AND r.event_name IS NOT DISTINCT FROM s.event_name
