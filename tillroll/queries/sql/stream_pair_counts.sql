-- uses: sent_lines
SELECT
    a.product_id AS product_a, b.product_id AS product_b, count(DISTINCT a.order_id) AS pair_count
FROM sent_lines a
JOIN sent_lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL
