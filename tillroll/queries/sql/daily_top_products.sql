-- uses: lines
WITH sold AS (
    SELECT order_time::DATE AS order_date, product_id, sum(item_count)::BIGINT AS total_sold
    FROM lines
    WHERE order_time IS NOT NULL AND product_id IS NOT NULL AND item_count IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_date,
    row_number() OVER (PARTITION BY order_date ORDER BY total_sold DESC, product_id)::INT AS rank,
    product_id,
    total_sold
FROM sold
QUALIFY rank <= 10
