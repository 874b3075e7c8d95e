-- uses: stored_orders, sent_orders
SELECT m.msg_offset, m.order_id, CASE
    WHEN NOT m.valid THEN 'invalid'
    WHEN count(s.order_id) = 0 THEN 'missing'
    WHEN bool_or(
        (m.user_id, m.session_id, m.order_time, m.total_price, m.payment_type, m.products)
        IS NOT DISTINCT FROM
        (s.user_id, s.session_id, s.order_time, s.total_price, s.payment_type, s.products)
    ) THEN 'stored'
    ELSE 'changed'
END AS status
FROM sent_orders m
LEFT JOIN stored_orders s ON s.order_id = m.order_id
GROUP BY m.msg_offset, m.order_id, m.valid
