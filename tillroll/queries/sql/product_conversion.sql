-- uses: stored_events, lines
WITH touches AS (
    SELECT session_id, product_id, list(event_name) AS kinds, bool_or(is_order) AS ordered
    FROM (
        SELECT session_id, product_id, event_name, false AS is_order FROM stored_events
        UNION ALL
        SELECT session_id, product_id, NULL, true FROM lines
    )
    WHERE session_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    product_id,
    count(*) FILTER (WHERE list_contains(kinds, 'PageVisited')) AS view_sessions,
    count(*) FILTER (WHERE list_contains(kinds, 'CheckedProductReviews')) AS review_sessions,
    count(*) FILTER (WHERE list_contains(kinds, 'AddedBasket')) AS basket_sessions,
    count(*) FILTER (WHERE ordered) AS order_sessions,
    count(*) FILTER (WHERE ordered AND list_contains(kinds, 'PageVisited')) AS converted_sessions,
    converted_sessions / nullif(view_sessions, 0) AS conversion
FROM touches
GROUP BY product_id
