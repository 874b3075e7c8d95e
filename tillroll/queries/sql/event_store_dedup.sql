SELECT min(doc_id) AS doc_id, count(*) AS copies
FROM user_events
GROUP BY
    user_id, session_id, event_name, event_time,
    attributes.product_id, attributes.price, attributes.discount
