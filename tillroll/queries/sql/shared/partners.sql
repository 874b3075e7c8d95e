-- uses: basket_items
-- Every pair of products that share a basket, in both directions.
SELECT
    a.product_id,
    row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT AS rank,
    b.product_id AS partner_id,
    count(*) AS pair_count
FROM basket_items a
JOIN basket_items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id
