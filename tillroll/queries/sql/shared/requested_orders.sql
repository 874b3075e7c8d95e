-- Each element of each purchase request that is an array, read strictly.
WITH arrays AS (
    SELECT request_id, json_extract(TRY_CAST(payload AS JSON), '$[*]') AS docs
    FROM purchase_requests
), elements AS (
    SELECT
        request_id,
        (generate_subscripts(docs, 1) - 1)::INT AS position,
        unnest(docs) AS doc,
        '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS number
    FROM arrays
)
SELECT request_id, position, doc, coalesce(
    json_type(doc, '$.SessionId') = 'VARCHAR'
    AND json_type(doc, '$.TimeStamp') = 'VARCHAR'
    AND json_type(doc, '$.UserId') = 'VARCHAR'
    AND json_type(doc, '$.OrderId') = 'VARCHAR'
    AND json_type(doc, '$.PaymentType') = 'VARCHAR'
    AND regexp_full_match(doc ->> 'TotalPrice', number)
    AND json_type(doc, '$.Products') = 'ARRAY'
    AND NOT list_contains([
        coalesce(
            json_type(line, '$.ProductId') = 'VARCHAR'
            AND regexp_full_match(line ->> 'ItemCount', number)
            AND TRY_CAST(line ->> 'ItemCount' AS DOUBLE) % 1 = 0
            AND regexp_full_match(line ->> 'ItemPrice', number)
            AND regexp_full_match(line ->> 'ItemDiscount', number),
            false)
        FOR line IN json_extract(doc, '$.Products[*]')
    ], false),
    false
) AS complete
FROM elements
