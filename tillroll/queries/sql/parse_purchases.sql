-- uses: sent_orders
WITH numbered AS (
    SELECT *, unnest(if(len(products) > 0, generate_series(1, len(products)), [0]))::INT AS line_no
    FROM sent_orders
)
SELECT
    msg_offset, line_no, order_id, user_id, session_id, order_time, total_price, payment_type,
    unnest(products[line_no])
FROM numbered
