-- uses: warehouse
SELECT * FROM orders_clean
