-- uses: units_sold
SELECT
    row_number() OVER (ORDER BY total_sold DESC NULLS LAST, product_id NULLS FIRST)::INT AS rank, *
FROM units_sold
QUALIFY rank <= 10
