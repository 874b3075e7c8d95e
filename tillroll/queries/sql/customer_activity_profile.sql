-- uses: stored_orders
WITH activity AS (
    SELECT user_id, true AS is_event, event_name FROM user_events
    UNION ALL BY NAME
    SELECT user_id, total_price, order_time FROM stored_orders
), favorites AS (
    SELECT user_id, payment_type
    FROM stored_orders
    WHERE payment_type IS NOT NULL
    GROUP BY user_id, payment_type
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, payment_type) = 1
)
SELECT
    user_id,
    count(*) FILTER (WHERE event_name = 'PageVisited') AS page_visits,
    count(*) FILTER (WHERE event_name = 'AddedBasket') AS basket_adds,
    count(*) FILTER (WHERE event_name = 'CheckedProductReviews') AS review_checks,
    count(is_event) - page_visits - basket_adds - review_checks AS other_events,
    count(total_price) AS order_count,
    coalesce(sum(total_price), 0) AS total_spending,
    any_value(payment_type) AS favorite_payment,
    max(order_time) AS last_order_time
FROM activity
LEFT JOIN favorites USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
