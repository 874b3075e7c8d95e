-- uses: sent_events
SELECT * EXCLUDE (arrived_at, parseable, seen_at)
FROM sent_events
WHERE parseable
