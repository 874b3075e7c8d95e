-- uses: lines, sent_lines
SELECT product_id, sum(item_count)::BIGINT AS total_sold
FROM (
    SELECT product_id, item_count FROM lines
    UNION ALL
    SELECT product_id, item_count FROM sent_lines
)
GROUP BY product_id
