-- uses: accepted_orders, lines
WITH all_lines AS (
    SELECT product_id, item_count, false AS is_new FROM lines
    UNION ALL
    SELECT
        unnest(doc ->> '$.Products[*].ProductId'),
        TRY_CAST(unnest(doc ->> '$.Products[*].ItemCount')::DOUBLE AS INT),
        true
    FROM accepted_orders
    WHERE TRY_CAST(doc ->> 'TotalPrice' AS DOUBLE) > 0
)
SELECT
    product_id,
    sum(item_count)::BIGINT AS total_sold,
    coalesce(sum(item_count) FILTER (WHERE is_new), 0)::BIGINT AS new_sold
FROM all_lines
GROUP BY product_id
