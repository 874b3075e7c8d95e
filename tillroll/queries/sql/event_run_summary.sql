-- uses: sent_events
WITH runs AS (
    SELECT
        time_bucket(INTERVAL 2 MINUTE, arrived_at) + INTERVAL 2 MINUTE AS run_at,
        count(*) FILTER (WHERE parseable) AS inserted,
        count(*) FILTER (WHERE NOT parseable) AS set_aside
    FROM sent_events
    GROUP BY ALL
), firsts AS (
    SELECT min(arrived_at) AS first_seen
    FROM (
        SELECT user_id, event_name, arrived_at FROM sent_events WHERE parseable
        UNION ALL
        SELECT user_id, event_name, TIMESTAMP '-infinity' FROM user_events
    )
    GROUP BY user_id, event_name
)
SELECT *, (SELECT count(*) FROM firsts WHERE first_seen < run_at) AS combinations
FROM runs
