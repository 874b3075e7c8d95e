-- uses: customer_totals
SELECT
    *,
    coalesce(
        (total_spending - avg(total_spending) OVER ())
            / nullif(stddev_pop(total_spending) OVER (), 0),
        0
    ) AS total_spending_z,
    coalesce(
        (order_count - avg(order_count) OVER ()) / nullif(stddev_pop(order_count) OVER (), 0), 0
    ) AS order_count_z
FROM customer_totals
