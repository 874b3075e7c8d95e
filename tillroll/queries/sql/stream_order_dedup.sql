-- uses: sent_orders
SELECT DISTINCT order_id, user_id, order_time, total_price
FROM sent_orders
WHERE valid
