-- uses: stored_orders
SELECT * EXCLUDE (products), unnest(products, recursive := true)
FROM stored_orders
