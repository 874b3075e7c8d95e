-- uses: lines
SELECT
    payment_type,
    count(*) AS line_count,
    floor(1000 * count(*) / sum(count(*)) OVER () + 0.5) / 10 AS percent
FROM lines
WHERE payment_type IS NOT NULL
GROUP BY payment_type
