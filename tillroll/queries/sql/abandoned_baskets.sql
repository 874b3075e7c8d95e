-- uses: stored_events, lines
SELECT
    session_id,
    product_id,
    user_id,
    count(*) OVER (PARTITION BY session_id, product_id) AS add_count,
    price
FROM stored_events
ANTI JOIN lines USING (session_id, product_id)
WHERE event_name = 'AddedBasket' AND session_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY session_id, product_id ORDER BY seen_at DESC NULLS LAST, doc_id DESC
)
