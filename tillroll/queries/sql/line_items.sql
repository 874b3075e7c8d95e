-- uses: lines
SELECT order_id, user_id, payment_type, product_id, item_count, item_price, item_discount
FROM lines
