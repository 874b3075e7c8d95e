-- uses: repeats
SELECT user_id, count(DISTINCT product_id) AS distinct_products
FROM repeats
GROUP BY user_id
HAVING distinct_products > 1
