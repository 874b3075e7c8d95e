-- uses: stored_events
WITH steps AS (
    SELECT
        event_name AS from_event,
        lead(event_name) OVER visit AS to_event,
        (epoch_us(lead(seen_at) OVER visit) - epoch_us(seen_at)) / 1e6 AS gap
    FROM stored_events
    WHERE session_id IS NOT NULL AND event_name IS NOT NULL AND seen_at IS NOT NULL
    WINDOW visit AS (PARTITION BY session_id ORDER BY seen_at, doc_id)
)
SELECT
    from_event,
    to_event,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS share,
    avg(gap) AS mean_seconds
FROM steps
WHERE to_event IS NOT NULL
GROUP BY from_event, to_event
