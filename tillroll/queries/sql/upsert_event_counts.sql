SELECT
    coalesce(r.user_id, s.user_id) AS user_id,
    coalesce(r.event_name, s.event_name) AS event_name,
    coalesce(r.event_count, s.event_count) AS event_count,
    s.event_count AS previous_count,
    CASE
        WHEN s.event_count IS NULL THEN 'inserted'
        WHEN r.event_count IS NULL THEN 'kept'
        WHEN r.event_count = s.event_count THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM (SELECT user_id, event_name, count(*) AS event_count FROM user_events GROUP BY ALL) r
FULL JOIN stored_event_counts s
    ON r.user_id IS NOT DISTINCT FROM s.user_id AND r.event_name IS NOT DISTINCT FROM s.event_name
