-- uses: partners
SELECT * FROM partners WHERE rank <= 10
