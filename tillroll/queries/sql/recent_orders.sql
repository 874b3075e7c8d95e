-- uses: last_hour
SELECT * EXCLUDE (products), len(products)::INT AS line_count FROM last_hour
