-- uses: lines
SELECT product_id, sum(item_count)::BIGINT AS total_sold
FROM lines
GROUP BY product_id
