-- uses: requested_orders
SELECT request_id, position, doc
FROM requested_orders
QUALIFY bool_and(complete) OVER (PARTITION BY request_id)
