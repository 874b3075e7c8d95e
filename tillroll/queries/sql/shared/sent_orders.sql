-- Order messages, read leniently.
WITH documents AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS doc
    FROM purchase_messages
), fields AS (
    SELECT
        msg_offset,
        make_timestamp(epoch_us(arrived_at)) AS arrived_at,
        payload,
        doc IS NOT NULL AS parseable,
        doc ->> 'OrderId' AS order_id,
        doc ->> 'UserId' AS user_id,
        doc ->> 'SessionId' AS session_id,
        doc ->> 'TimeStamp' AS stamp,
        CASE WHEN json_type(doc -> 'TotalPrice') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN (doc ->> 'TotalPrice')::DOUBLE END AS total_price,
        doc ->> 'PaymentType' AS payment_type,
        CASE WHEN json_type(doc -> 'Products') = 'ARRAY' THEN [
            CASE WHEN json_type(line) = 'OBJECT' THEN {
                product_id: line ->> 'ProductId',
                item_count: CASE WHEN json_type(line, '$.ItemCount') IN ('UBIGINT', 'BIGINT')
                    THEN TRY_CAST(line ->> 'ItemCount' AS INT) END,
                item_price: CASE
                    WHEN json_type(line, '$.ItemPrice') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                    THEN (line ->> 'ItemPrice')::DOUBLE END,
                item_discount: CASE
                    WHEN json_type(line, '$.ItemDiscount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                    THEN (line ->> 'ItemDiscount')::DOUBLE END
            } END
            FOR line IN json_extract(doc, '$.Products[*]')
        ] END AS products
    FROM documents
)
SELECT
    * EXCLUDE (stamp),
    make_timestamp(epoch_us(TRY_CAST(CASE
        WHEN regexp_full_match(stamp, '[\d-]{10}T[\d:]{8}(\.\d+)?')
        THEN stamp || 'Z'
        WHEN regexp_full_match(stamp, '[\d-]{10}T[\d:]{8}(\.\d+)?(Z|[+-]\d\d:\d\d)')
        THEN stamp
    END AS TIMESTAMPTZ))) AS order_time,
    session_id IS NOT NULL AND user_id IS NOT NULL AND order_id IS NOT NULL
        AND coalesce(total_price > 0, false) AS valid
FROM fields
