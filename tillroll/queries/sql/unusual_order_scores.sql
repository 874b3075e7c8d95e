WITH points AS (
    SELECT
        order_id,
        total_price,
        coalesce(len(products), 0)::INT AS line_count,
        ln(total_price) AS x,
        ln(1 + line_count) AS y
    FROM purchases
    WHERE isfinite(total_price) AND total_price > 0
), standardized AS (
    SELECT
        *,
        (x - avg(x) OVER ()) / nullif(stddev_pop(x) OVER (), 0) AS u,
        (y - avg(y) OVER ()) / nullif(stddev_pop(y) OVER (), 0) AS v,
        corr(x, y) OVER () AS r
    FROM points
)
SELECT
    order_id,
    total_price,
    line_count,
    CASE WHEN 1 - r * r > 1e-12 THEN (u * u - 2 * r * u * v + v * v) / (1 - r * r) END AS score,
    coalesce(score > 13.82, false) AS unusual
FROM standardized
