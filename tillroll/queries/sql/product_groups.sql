-- uses: partners, popularity
WITH RECURSIVE links AS (
    SELECT p.product_id, p.partner_id
    FROM partners p
    JOIN popularity a ON a.product_id = p.product_id
    JOIN popularity b ON b.product_id = p.partner_id
    WHERE pair_count >= 2 AND 20 * pair_count >= a.baskets AND 20 * pair_count >= b.baskets
), reached (product_id, origin) AS (
    SELECT product_id, product_id FROM popularity
    UNION
    SELECT partner_id, origin FROM reached JOIN links USING (product_id) WHERE origin < partner_id
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY product_id
