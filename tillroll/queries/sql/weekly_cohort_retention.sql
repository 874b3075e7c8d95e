-- uses: stored_orders
WITH cohorts AS (
    SELECT
        user_id,
        date_trunc('week', min(order_time))::DATE AS cohort_week,
        count(*) OVER (PARTITION BY date_trunc('week', min(order_time))) AS cohort_size
    FROM stored_orders
    GROUP BY user_id
)
SELECT
    cohort_week,
    ((order_time::DATE - cohort_week) // 7)::INT AS week_offset,
    cohort_size,
    count(DISTINCT user_id) AS active_customers,
    count(DISTINCT user_id) / cohort_size AS retention
FROM stored_orders
JOIN cohorts USING (user_id)
WHERE order_time IS NOT NULL
GROUP BY cohort_week, week_offset, cohort_size
