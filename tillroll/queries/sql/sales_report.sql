-- uses: units_sold, last_hour, repeats
(
    SELECT
        'top_products' AS section,
        product_id AS item,
        total_sold::DOUBLE AS amount,
        NULL::TIMESTAMP AS moment
    FROM units_sold
    ORDER BY total_sold DESC NULLS LAST, product_id NULLS FIRST
    LIMIT 10
)
UNION ALL
SELECT 'payment_types', payment_type, count(*), NULL FROM stored_orders GROUP BY payment_type
UNION ALL
(
    SELECT 'top_recent_customers', user_id, sum(total_price), NULL
    FROM last_hour
    GROUP BY user_id
    ORDER BY round(sum(total_price), 2) DESC, user_id
    LIMIT 10
)
UNION ALL
SELECT 'multi_repeat_customers', user_id, count(product_id), NULL
FROM repeats
GROUP BY user_id
HAVING count(product_id) > 1
UNION ALL
SELECT 'time_range', 'min', NULL, min(order_time) FROM stored_orders
UNION ALL
SELECT 'time_range', 'max', NULL, max(order_time) FROM stored_orders
