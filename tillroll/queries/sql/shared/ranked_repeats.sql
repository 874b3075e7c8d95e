-- uses: repeats
SELECT
    row_number() OVER (ORDER BY sum(total_count) DESC, product_id NULLS FIRST)::INT AS rank,
    product_id,
    sum(total_count)::BIGINT AS total_purchased_count
FROM repeats
GROUP BY product_id
