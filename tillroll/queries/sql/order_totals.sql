WITH amounts AS (
    SELECT order_id, total_price, [line.item_price * line.item_count FOR line IN products] AS parts
    FROM purchases
)
SELECT
    order_id,
    total_price,
    if(list_count(parts) = len(parts), coalesce(list_sum(parts), 0), NULL) AS computed_total,
    abs(total_price - computed_total) < 0.005 AS matches
FROM amounts
