-- uses: partners
SELECT
    row_number() OVER (ORDER BY pair_count DESC, product_id, partner_id)::INT AS rank,
    product_id AS product_a,
    partner_id AS product_b,
    pair_count,
    product_id || ' & ' || partner_id AS pair_label
FROM partners
WHERE product_id < partner_id
ORDER BY 1
LIMIT 20
