-- uses: sent_orders
WITH windowed AS (
    SELECT
        time_bucket(INTERVAL 15 MINUTE, order_time) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start,
        user_id,
        total_price
    FROM sent_orders
    WHERE valid AND order_time IS NOT NULL
)
SELECT
    window_start,
    row_number() OVER (
        PARTITION BY window_start ORDER BY round(sum(total_price), 2) DESC, user_id
    )::INT AS rank,
    user_id,
    sum(total_price) AS total_spent
FROM windowed
GROUP BY window_start, user_id
QUALIFY rank <= 10
