-- uses: sent_lines
SELECT
    user_id,
    sum(total_price) OVER customer AS total_spending,
    count(*) OVER customer AS order_count,
    (SELECT count(DISTINCT product_id) FROM sent_lines l WHERE l.user_id = o.user_id)
        AS distinct_products,
    order_id AS last_order_id,
    order_time AS last_order_time
FROM sent_orders o
WHERE valid
WINDOW customer AS (PARTITION BY user_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id ORDER BY order_time DESC NULLS LAST, msg_offset DESC
)
