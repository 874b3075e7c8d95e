-- uses: stored_events
WITH observed AS (
    SELECT product_id, seen_at, min(price) AS price
    FROM stored_events
    WHERE product_id IS NOT NULL AND seen_at IS NOT NULL AND isfinite(price)
    GROUP BY ALL
), changes AS (
    SELECT *, row_number() OVER in_turn AS turn, count(*) OVER (PARTITION BY product_id) AS turns
    FROM observed
    WINDOW in_turn AS (PARTITION BY product_id ORDER BY seen_at)
    QUALIFY price IS DISTINCT FROM lag(price) OVER in_turn
)
SELECT product_id, seen_at AS valid_from, lead(seen_at) OVER in_turn AS valid_to, price,
       coalesce(lead(turn) OVER in_turn, turns + 1) - turn AS observations
FROM changes
WINDOW in_turn AS (PARTITION BY product_id ORDER BY seen_at)
