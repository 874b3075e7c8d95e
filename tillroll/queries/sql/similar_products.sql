-- uses: owned
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers FROM owned QUALIFY buyers >= 3
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS shared_buyers,
    count(*) / (a.buyers + b.buyers - count(*)) AS similarity
FROM sized a
JOIN sized b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING 10 * count(*) >= 3 * (a.buyers + b.buyers - count(*))
