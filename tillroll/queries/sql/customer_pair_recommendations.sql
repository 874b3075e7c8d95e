-- uses: partners, owned
WITH candidates AS (
    SELECT user_id, partner_id AS product_id, sum(pair_count)::BIGINT AS score
    FROM owned
    JOIN partners USING (product_id)
    WHERE rank <= 10
    GROUP BY user_id, partner_id
)
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id)::INT AS rank,
    product_id,
    score
FROM candidates
ANTI JOIN owned USING (user_id, product_id)
QUALIFY rank <= 10
