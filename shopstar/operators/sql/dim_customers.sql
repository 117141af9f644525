-- uses: warehouse
SELECT * FROM dim_customers
