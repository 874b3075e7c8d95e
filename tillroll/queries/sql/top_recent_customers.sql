-- uses: last_hour
SELECT
    row_number() OVER (ORDER BY round(sum(total_price), 2) DESC, user_id)::INT AS rank,
    user_id,
    sum(total_price) AS total_spent
FROM last_hour
GROUP BY user_id
QUALIFY rank <= 10
