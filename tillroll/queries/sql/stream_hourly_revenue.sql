-- uses: sent_orders
SELECT
    date_trunc('hour', order_time) AS window_start,
    payment_type,
    count(*) AS order_count,
    sum(total_price) AS revenue,
    max(total_price) AS largest_order
FROM sent_orders
WHERE valid AND order_time IS NOT NULL
GROUP BY ALL
