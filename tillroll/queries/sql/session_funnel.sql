-- uses: stored_events, stored_orders
WITH entries AS (
    SELECT
        session_id,
        min(seen_at) FILTER (WHERE event_name = 'PageVisited') AS entered,
        count(*) FILTER (WHERE event_name = 'CheckedProductReviews') > 0 AS read_reviews
    FROM stored_events
    WHERE session_id IS NOT NULL AND seen_at IS NOT NULL
    GROUP BY session_id
    HAVING entered IS NOT NULL
), additions AS (
    SELECT session_id, min(seen_at) AS added_at
    FROM entries
    JOIN stored_events USING (session_id)
    WHERE event_name = 'AddedBasket' AND seen_at >= entered
    GROUP BY session_id
), sales AS (
    SELECT session_id, min(order_time) AS ordered_at
    FROM additions
    JOIN stored_orders USING (session_id)
    WHERE order_time >= added_at
    GROUP BY session_id
)
SELECT
    entered::DATE AS entry_date,
    read_reviews,
    count(*) AS visited,
    count(added_at) AS added,
    count(ordered_at) AS ordered
FROM entries
LEFT JOIN additions USING (session_id)
LEFT JOIN sales USING (session_id)
GROUP BY ALL
