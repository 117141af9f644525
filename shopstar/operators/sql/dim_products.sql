-- uses: warehouse
SELECT * FROM dim_products
