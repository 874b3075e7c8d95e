-- uses: sent_orders
SELECT
    order_id, user_id, session_id, order_time, total_price, payment_type,
    len(products)::INT AS line_count
FROM sent_orders
WHERE NOT valid
GROUP BY order_id, user_id, session_id, order_time, total_price, payment_type, products
