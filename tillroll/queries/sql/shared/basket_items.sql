-- uses: lines
SELECT DISTINCT order_id, product_id
FROM lines
WHERE product_id IS NOT NULL
