-- uses: partners
WITH RECURSIVE shares AS (
    SELECT *, pair_count / sum(pair_count) OVER (PARTITION BY product_id) AS share FROM partners
), steps (step, product_id, score, products) AS (
    SELECT 0, product_id, 1 / count(*) OVER (), count(*) OVER () FROM partners GROUP BY product_id
    UNION ALL
    SELECT step + 1, partner_id, 0.15::DOUBLE / products + 0.85 * sum(score * share), products
    FROM steps
    JOIN shares USING (product_id)
    WHERE step < 20
    GROUP BY step, partner_id, products
)
SELECT product_id, score FROM steps WHERE step = 20
