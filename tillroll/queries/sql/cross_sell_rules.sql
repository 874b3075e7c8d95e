-- uses: partners, popularity
SELECT
    p.product_id AS antecedent,
    p.partner_id AS consequent,
    pair_count,
    pair_count / everything AS support,
    pair_count / a.baskets AS confidence,
    (pair_count / a.baskets) / (b.baskets / everything) AS lift
FROM (SELECT *, (SELECT count(DISTINCT order_id) FROM basket_items) AS everything FROM partners) p
JOIN popularity a ON a.product_id = p.product_id
JOIN popularity b ON b.product_id = p.partner_id
WHERE pair_count >= 2
