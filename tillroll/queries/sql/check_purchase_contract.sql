-- uses: requested_orders
WITH verdicts AS (
    SELECT
        request_id,
        count(position)::INT AS order_count,
        count(*) FILTER (WHERE NOT complete)::INT AS bad_orders,
        min(position) FILTER (WHERE NOT complete) AS first_bad
    FROM purchase_requests
    LEFT JOIN requested_orders USING (request_id)
    WHERE json_type(TRY_CAST(payload AS JSON)) = 'ARRAY'
    GROUP BY request_id
)
SELECT
    request_id,
    coalesce(bad_orders = 0, false) AS accepted,
    order_count,
    bad_orders,
    first_bad,
    if(bad_orders = 0, order_count, 0) AS n_sent
FROM purchase_requests
LEFT JOIN verdicts USING (request_id)
