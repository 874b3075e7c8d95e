-- uses: stored_orders
SELECT
    order_time::DATE AS order_date,
    sum(copies)::BIGINT AS rows_before,
    count(*) AS rows_after,
    sum(total_price) AS revenue
FROM (SELECT *, count(*) AS copies FROM stored_orders GROUP BY ALL)
GROUP BY ALL
