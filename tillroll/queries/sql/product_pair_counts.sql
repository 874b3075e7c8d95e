-- uses: partners
SELECT product_id AS product_a, partner_id AS product_b, pair_count
FROM partners
WHERE product_id < partner_id
