-- uses: payment_shares
SELECT * FROM payment_shares
