SELECT
    doc_id,
    user_id,
    session_id,
    event_name,
    attributes.product_id,
    attributes.price,
    make_timestamp(epoch_us(TRY_CAST(CASE
        WHEN regexp_full_match(event_time, '[\d-]{10}T[\d:]{8}(\.\d+)?')
        THEN event_time || 'Z'
        WHEN regexp_full_match(event_time, '[\d-]{10}T[\d:]{8}(\.\d+)?(Z|[+-]\d\d:\d\d)')
        THEN event_time
    END AS TIMESTAMPTZ))) AS seen_at
FROM user_events
