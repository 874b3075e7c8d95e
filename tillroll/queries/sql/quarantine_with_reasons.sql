-- uses: sent_orders
SELECT msg_offset, CASE WHEN NOT parseable THEN 'unparseable' ELSE concat_ws(
    ',',
    CASE WHEN session_id IS NULL THEN 'no_session' END,
    CASE WHEN user_id IS NULL THEN 'no_user' END,
    CASE WHEN order_id IS NULL THEN 'no_order' END,
    CASE WHEN total_price IS NULL THEN 'no_total' END,
    CASE WHEN total_price <= 0 THEN 'total_not_positive' END
) END AS reasons, payload
FROM sent_orders
WHERE NOT valid
