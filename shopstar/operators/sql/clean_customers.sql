-- uses: warehouse
SELECT * FROM customers_clean
