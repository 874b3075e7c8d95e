-- uses: basket_items
WITH RECURSIVE held (order_id, members, basket_count) AS (
    SELECT order_id, [product_id], 0::BIGINT FROM basket_items
    UNION ALL
    SELECT
        held.order_id,
        list_append(members, product_id),
        count(*) OVER (PARTITION BY members, product_id) AS holders
    FROM held
    JOIN basket_items ON basket_items.order_id = held.order_id AND product_id > members[-1]
    QUALIFY holders
        >= (SELECT greatest(3, ceil(count(DISTINCT order_id) / 10000)) FROM basket_items)
)
SELECT array_to_string(members, ' & ') AS itemset, len(members)::INT AS set_size, basket_count
FROM held
WHERE len(members) > 1
GROUP BY members, basket_count
