-- uses: stored_orders
SELECT *
FROM stored_orders
WHERE order_time BETWEEN TIMESTAMP '2025-06-29 23:00:00' AND TIMESTAMP '2025-06-30 00:00:00'
