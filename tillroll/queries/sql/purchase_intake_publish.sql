-- uses: accepted_orders
SELECT
    'PurchasedItem' AS topic,
    doc ->> 'OrderId' AS order_id,
    doc ->> 'UserId' AS user_id,
    doc ->> 'SessionId' AS session_id,
    doc ->> 'TimeStamp' AS time_text,
    (doc ->> 'TotalPrice')::DOUBLE AS total_price,
    doc ->> 'PaymentType' AS payment_type,
    json_array_length(doc, '$.Products')::INT AS line_count,
    coalesce(list_sum((doc ->> '$.Products[*].ItemCount')::DOUBLE[]), 0)::BIGINT AS units
FROM accepted_orders
