-- uses: sent_orders
-- The lines of valid order messages.
SELECT msg_offset, order_id, user_id, session_id, order_time, unnest(products, recursive := true)
FROM sent_orders
WHERE valid
