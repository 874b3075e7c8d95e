-- uses: sent_orders
SELECT msg_offset, user_id, order_id, total_price, concat_ws(
    chr(10),
    '🚨 Büyük Alışveriş Uyarısı!',
    'Kullanıcı: ' || user_id,
    'Sipariş ID: ' || order_id,
    printf('Tutar: %.2f TL', total_price)
) AS message
FROM sent_orders
WHERE valid AND total_price > 10000
