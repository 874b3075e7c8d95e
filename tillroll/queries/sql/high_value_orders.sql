-- uses: stored_orders
SELECT * EXCLUDE (products), len(products)::INT AS line_count
FROM stored_orders
WHERE total_price > 10000
