-- uses: checked_events
SELECT
    'UserEvents' AS topic,
    doc ->> 'UserId' AS user_id,
    doc ->> 'SessionId' AS session_id,
    doc ->> 'EventName' AS event_name,
    doc ->> 'TimeStamp' AS event_time,
    doc ->> '$.Attributes.ProductId' AS product_id,
    (doc ->> '$.Attributes.Price')::DOUBLE AS price,
    (doc ->> '$.Attributes.Discount')::DOUBLE AS discount
FROM checked_events
WHERE errors = ''
