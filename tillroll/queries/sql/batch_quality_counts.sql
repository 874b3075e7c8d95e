-- uses: sent_orders
SELECT
    date_trunc('hour', arrived_at) AS batch_start,
    count(*) AS raw_count,
    count(*) FILTER (WHERE valid) AS valid_count,
    count(DISTINCT (order_id, user_id, session_id, order_time, total_price, payment_type, products))
        FILTER (WHERE NOT valid) AS invalid_count,
    count(*) FILTER (WHERE valid AND total_price > 10000) AS high_value_count
FROM sent_orders
GROUP BY ALL
