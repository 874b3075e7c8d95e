-- uses: lines
WITH earners AS (
    SELECT product_id, sum(round(item_price * 100)::HUGEINT * item_count) AS cents
    FROM lines
    WHERE product_id IS NOT NULL AND isfinite(item_price)
    GROUP BY product_id
    HAVING cents > 0
)
SELECT
    product_id,
    cents / 100 AS revenue,
    row_number() OVER ranking AS rank,
    sum(cents) OVER ranking / sum(cents) OVER () AS cumulative_share
FROM earners
WINDOW ranking AS (ORDER BY cents DESC, product_id)
