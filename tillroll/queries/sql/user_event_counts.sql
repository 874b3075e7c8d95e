SELECT user_id, event_name, count(*) AS event_count
FROM user_events
GROUP BY ALL
