-- uses: stored_orders
SELECT
    moment.user_id,
    moment.order_time,
    count(*) AS order_count,
    sum(total_price) AS hour_spend,
    round(sum(total_price), 2) > 10000 AND max(total_price) <= 10000 AS split_alert
FROM (SELECT DISTINCT user_id, order_time FROM stored_orders) moment
JOIN stored_orders earlier
    ON earlier.user_id = moment.user_id
    AND earlier.order_time BETWEEN moment.order_time - INTERVAL 1 HOUR AND moment.order_time
GROUP BY moment.user_id, moment.order_time
