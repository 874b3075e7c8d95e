-- uses: sent_events
WITH paused AS (
    SELECT
        *,
        seen_at > INTERVAL 30 MINUTE + lag(seen_at) OVER (PARTITION BY user_id ORDER BY seen_at)
            AS after_pause
    FROM sent_events
    WHERE user_id IS NOT NULL AND seen_at IS NOT NULL
), numbered AS (
    SELECT
        *, count(*) FILTER (WHERE after_pause) OVER (PARTITION BY user_id ORDER BY seen_at) AS spell
    FROM paused
)
SELECT
    user_id,
    min(seen_at) AS first_time,
    max(seen_at) AS last_time,
    count(*) AS event_count,
    count(*) FILTER (WHERE event_name = 'AddedBasket') AS basket_adds
FROM numbered
GROUP BY user_id, spell
