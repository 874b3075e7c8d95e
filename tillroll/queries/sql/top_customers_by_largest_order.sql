-- uses: last_hour
SELECT
    row_number() OVER (ORDER BY max(total_price) DESC, user_id)::INT AS rank,
    user_id,
    max(total_price) AS largest_order
FROM last_hour
GROUP BY user_id
QUALIFY rank <= 10
