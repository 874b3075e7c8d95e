-- uses: lines
SELECT order_id, product_id FROM lines
