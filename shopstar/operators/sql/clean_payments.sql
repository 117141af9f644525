-- uses: warehouse
SELECT * FROM payments_clean
