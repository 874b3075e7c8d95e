-- uses: stored_orders
SELECT min(order_time) AS min_time, max(order_time) AS max_time FROM stored_orders
