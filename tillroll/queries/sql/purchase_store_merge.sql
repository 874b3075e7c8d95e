-- uses: stored_orders, sent_orders
WITH versions AS (
    SELECT order_id, user_id, order_time, total_price, false AS is_message FROM stored_orders
    UNION ALL
    SELECT order_id, user_id, order_time, total_price, true FROM sent_orders WHERE valid
)
SELECT order_id, user_id, order_time, total_price, CASE
    WHEN order_id NOT IN (SELECT order_id FROM stored_orders) THEN 'inserted'
    WHEN is_message THEN 'updated'
    ELSE 'kept'
END AS action
FROM versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id ORDER BY order_time DESC NULLS LAST, total_price DESC, user_id, is_message
)
