-- uses: warehouse
SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders
