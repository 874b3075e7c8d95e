-- uses: ranked_repeats
SELECT * FROM ranked_repeats WHERE rank <= 10
