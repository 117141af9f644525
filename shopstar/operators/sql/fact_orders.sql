-- uses: warehouse
SELECT * FROM fact_orders
