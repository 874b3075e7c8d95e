-- uses: lines
SELECT user_id, product_id, sum(item_count)::BIGINT AS total_count
FROM lines
GROUP BY ALL
