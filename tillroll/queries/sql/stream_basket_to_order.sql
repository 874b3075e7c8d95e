-- uses: sent_events, sent_lines
SELECT DISTINCT
    e.msg_offset AS event_offset,
    l.msg_offset AS order_offset,
    l.order_id,
    l.product_id,
    (epoch_us(l.order_time) - epoch_us(e.seen_at)) / 1e6 AS seconds_to_order
FROM sent_events e
JOIN sent_lines l
    ON l.session_id = e.session_id
    AND l.product_id = e.product_id
    AND l.order_time BETWEEN e.seen_at AND e.seen_at + INTERVAL 1 HOUR
WHERE e.event_name = 'AddedBasket'
