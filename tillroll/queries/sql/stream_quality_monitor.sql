-- uses: sent_events, sent_orders
SELECT
    topic,
    date_trunc('hour', arrived_at) AS window_start,
    count(*) AS messages,
    count(*) FILTER (WHERE NOT parseable) AS unparseable,
    count(*) FILTER (WHERE parseable AND sent_at IS NULL) AS no_time,
    count(*) FILTER (WHERE sent_at < arrived_at - INTERVAL 2 MINUTE) AS late,
    count(*) FILTER (WHERE sent_at > arrived_at + INTERVAL 2 MINUTE) AS ahead
FROM (
    SELECT 'UserEvents' AS topic, arrived_at, parseable, seen_at AS sent_at FROM sent_events
    UNION ALL
    SELECT 'PurchasedItem', arrived_at, parseable, order_time FROM sent_orders
)
GROUP BY ALL
