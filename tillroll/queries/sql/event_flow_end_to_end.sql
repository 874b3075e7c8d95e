-- uses: checked_events
SELECT doc ->> 'UserId' AS user_id, doc ->> 'EventName' AS event_name, count(*) AS event_count
FROM checked_events
WHERE errors = ''
GROUP BY ALL
