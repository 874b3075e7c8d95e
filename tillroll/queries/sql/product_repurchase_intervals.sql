-- uses: lines
WITH days AS (
    SELECT DISTINCT user_id, product_id, order_time::DATE AS bought_on
    FROM lines
    WHERE product_id IS NOT NULL AND order_time IS NOT NULL
), gaps AS (
    SELECT
        *,
        bought_on - lag(bought_on) OVER (PARTITION BY user_id, product_id ORDER BY bought_on) AS gap
    FROM days
)
SELECT
    product_id,
    count(DISTINCT user_id) AS buyers,
    count(DISTINCT user_id) FILTER (WHERE gap IS NOT NULL) AS repeat_buyers,
    median(gap)::DOUBLE AS median_gap_days
FROM gaps
GROUP BY product_id
