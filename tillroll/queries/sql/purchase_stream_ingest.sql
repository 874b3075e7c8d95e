-- uses: sent_orders
SELECT
    if(valid, 'valid', 'invalid') AS folder,
    order_id, user_id, session_id, order_time, total_price, payment_type,
    len(products)::INT AS line_count,
    valid AND total_price > 10000 AS alerted
FROM sent_orders
GROUP BY
    valid, if(valid, msg_offset, NULL),
    order_id, user_id, session_id, order_time, total_price, payment_type, products
