-- uses: checked_events
SELECT request_id, errors = '' AS accepted, errors
FROM checked_events
