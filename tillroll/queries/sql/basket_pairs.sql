-- uses: basket_items
SELECT a.order_id, a.product_id AS product_a, b.product_id AS product_b
FROM basket_items a
JOIN basket_items b ON a.order_id = b.order_id AND a.product_id < b.product_id
