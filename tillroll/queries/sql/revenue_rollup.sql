-- uses: stored_orders
SELECT
    ['day_payment', 'day', 'payment', 'total'][1 + grouping(order_date, payment_type)] AS level,
    order_date,
    payment_type,
    count(*) AS order_count,
    count(DISTINCT user_id) AS customer_count,
    count(*) FILTER (WHERE total_price > 10000) AS high_value_count,
    sum(total_price) AS revenue
FROM (SELECT *, order_time::DATE AS order_date FROM stored_orders)
GROUP BY CUBE (order_date, payment_type)
HAVING count(*) > 0
