-- uses: units_sold, payment_shares
(
    SELECT
        'top_products' AS chart,
        product_id AS label,
        coalesce(total_sold, 0) AS amount,
        NULL::DOUBLE AS percent
    FROM units_sold
    WHERE product_id IS NOT NULL
    ORDER BY amount DESC, label
    LIMIT 10
)
UNION ALL
SELECT 'payment_types', * FROM payment_shares
