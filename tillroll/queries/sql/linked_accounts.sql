WITH RECURSIVE visits AS (
    SELECT user_id, session_id FROM user_events WHERE user_id <> ''
    UNION
    SELECT user_id, session_id FROM purchases WHERE user_id <> ''
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM visits a
    JOIN visits b ON a.session_id = b.session_id AND a.session_id <> '' AND a.user_id <> b.user_id
), reached (user_id, origin) AS (
    SELECT user_id, user_id FROM visits
    UNION
    SELECT other, origin FROM reached JOIN links USING (user_id) WHERE origin < other
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY user_id
