-- Event messages, read leniently.
WITH documents AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS doc
    FROM event_messages
), fields AS (
    SELECT
        msg_offset,
        make_timestamp(epoch_us(arrived_at)) AS arrived_at,
        doc IS NOT NULL AS parseable,
        doc ->> 'UserId' AS user_id,
        doc ->> 'SessionId' AS session_id,
        doc ->> 'EventName' AS event_name,
        doc ->> 'TimeStamp' AS event_time,
        doc ->> '$.Attributes.ProductId' AS product_id,
        CASE WHEN json_type(doc, '$.Attributes.Price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN (doc ->> '$.Attributes.Price')::DOUBLE END AS price,
        CASE WHEN json_type(doc, '$.Attributes.Discount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN (doc ->> '$.Attributes.Discount')::DOUBLE END AS discount
    FROM documents
)
SELECT
    *,
    make_timestamp(epoch_us(TRY_CAST(CASE
        WHEN regexp_full_match(event_time, '[\d-]{10}T[\d:]{8}(\.\d+)?')
        THEN event_time || 'Z'
        WHEN regexp_full_match(event_time, '[\d-]{10}T[\d:]{8}(\.\d+)?(Z|[+-]\d\d:\d\d)')
        THEN event_time
    END AS TIMESTAMPTZ))) AS seen_at
FROM fields
