-- uses: warehouse
SELECT * FROM products_clean
