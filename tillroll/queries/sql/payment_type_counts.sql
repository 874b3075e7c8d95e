SELECT payment_type, count(*) AS order_count
FROM purchases
GROUP BY payment_type
