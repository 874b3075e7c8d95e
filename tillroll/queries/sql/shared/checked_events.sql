-- Event requests, read strictly.
WITH documents AS (
    SELECT
        request_id,
        CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS doc,
        '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS number
    FROM event_requests
)
SELECT request_id, doc, CASE WHEN doc IS NULL THEN 'payload' ELSE concat_ws(
    ',',
    if(json_type(doc, '$.UserId') = 'VARCHAR', NULL, 'UserId'),
    if(json_type(doc, '$.SessionId') = 'VARCHAR', NULL, 'SessionId'),
    if(json_type(doc, '$.EventName') = 'VARCHAR', NULL, 'EventName'),
    if(json_type(doc, '$.TimeStamp') = 'VARCHAR', NULL, 'TimeStamp'),
    if(json_type(doc, '$.Attributes') = 'OBJECT', nullif(concat_ws(
        ',',
        if(json_type(doc, '$.Attributes.ProductId') = 'VARCHAR', NULL, 'Attributes.ProductId'),
        if(regexp_full_match(doc ->> '$.Attributes.Price', number), NULL, 'Attributes.Price'),
        if(regexp_full_match(doc ->> '$.Attributes.Discount', number), NULL, 'Attributes.Discount')
    ), ''), 'Attributes')
) END AS errors
FROM documents
