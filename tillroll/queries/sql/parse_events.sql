-- uses: sent_events
SELECT * EXCLUDE (arrived_at, seen_at)
FROM sent_events
