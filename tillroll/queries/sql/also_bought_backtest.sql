-- uses: basket_items
WITH dated AS (
    SELECT *
    FROM basket_items
    JOIN (
        SELECT order_id, min(order_time) >= TIMESTAMP '2025-06-16' AS is_test
        FROM stored_orders
        GROUP BY order_id
    ) USING (order_id)
), learned AS (
    SELECT
        a.product_id,
        b.product_id AS partner_id,
        row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id) AS rank
    FROM dated a
    JOIN dated b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    WHERE NOT a.is_test
    GROUP BY a.product_id, b.product_id
), tried AS (
    SELECT min(l.rank) AS best
    FROM dated a
    JOIN dated b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    LEFT JOIN learned l ON l.product_id = a.product_id AND l.partner_id = b.product_id
    WHERE a.is_test
    GROUP BY a.order_id, a.product_id
)
SELECT *, hits / nullif(trials, 0) AS hit_rate
FROM (
    SELECT
        k,
        (SELECT count(*) FROM tried) AS trials,
        (SELECT count(*) FROM tried WHERE best <= k) AS hits
    FROM (VALUES (1), (5), (10)) AS depths (k)
)
