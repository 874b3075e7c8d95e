SELECT user_id, sum(total_price) AS total_spending, count(*) AS order_count
FROM purchases
GROUP BY user_id
