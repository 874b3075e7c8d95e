-- uses: lines
SELECT DISTINCT user_id, product_id
FROM lines
WHERE product_id IS NOT NULL
