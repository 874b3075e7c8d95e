SELECT
    order_id,
    count(*) AS row_count,
    count(DISTINCT (user_id, session_id, order_time, total_price, payment_type, products))
        AS version_count,
    count(DISTINCT user_id) AS user_count,
    sum(total_price) - max(total_price) AS excess_revenue
FROM purchases
GROUP BY order_id
HAVING count(*) > 1
