-- uses: stored_orders
WITH customers AS (
    SELECT
        user_id,
        (DATE '2025-06-30' - max(order_time)::DATE)::INT AS recency_days,
        count(*) AS order_count,
        sum(total_price) AS total_spending,
        count(*) OVER () AS everyone
    FROM stored_orders
    WHERE order_time <= TIMESTAMP '2025-06-30'
    GROUP BY user_id
)
SELECT
    * EXCLUDE (everyone),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everyone)::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // everyone)::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY round(total_spending, 2)) - 1) // everyone)::INT AS m_score
FROM customers
