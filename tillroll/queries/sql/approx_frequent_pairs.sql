-- uses: partners
SELECT
    product_id AS product_a,
    partner_id AS product_b,
    pair_count AS estimated_count,
    sum(pair_count) OVER ()::BIGINT AS total_occurrences
FROM partners
WHERE product_id < partner_id
QUALIFY 2000 * pair_count >= total_occurrences
