WITH documents AS (
    SELECT 'UserEvents' AS topic, msg_offset, TRY_CAST(payload AS JSON) AS doc FROM event_messages
    UNION ALL
    SELECT 'PurchasedItem', msg_offset, TRY_CAST(payload AS JSON) FROM purchase_messages
), objects AS (
    SELECT topic, msg_offset, '' AS prefix, doc FROM documents
    UNION ALL
    SELECT topic, msg_offset, 'Attributes.', doc -> '$.Attributes' FROM documents
    UNION ALL
    SELECT topic, msg_offset, 'Products.', unnest(doc -> '$.Products[*]') FROM documents
), fields AS (
    SELECT
        topic,
        msg_offset,
        prefix || unnest(json_keys(doc)) AS field,
        unnest(json_type(doc, '$.*')) AS kind
    FROM objects
    WHERE json_type(doc) = 'OBJECT'
)
SELECT
    topic,
    field,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(DISTINCT msg_offset) AS message_count,
    min(msg_offset) AS first_offset
FROM fields
GROUP BY ALL
