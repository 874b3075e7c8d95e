-- uses: lines
SELECT
    order_id,
    count(DISTINCT product_id)::INT AS basket_size,
    coalesce(string_agg(DISTINCT product_id, ',' ORDER BY product_id), '') AS product_set
FROM lines
GROUP BY order_id
