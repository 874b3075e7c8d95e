-- uses: stored_events, lines
WITH bought AS (
    SELECT order_id, user_id, order_time, product_id, min(item_price) AS paid_price
    FROM lines
    WHERE order_time IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT b.*, e.doc_id, e.event_name, e.seen_at, e.price AS seen_price
FROM bought b
LEFT JOIN stored_events e
    ON e.user_id = b.user_id AND e.product_id = b.product_id AND e.seen_at <= b.order_time
QUALIFY 1 = row_number() OVER (
    PARTITION BY b.order_id, b.user_id, b.order_time, b.product_id
    ORDER BY e.seen_at DESC, e.doc_id DESC
)
