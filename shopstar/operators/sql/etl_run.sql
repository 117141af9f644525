-- uses: warehouse
SELECT 'customers_raw' AS table_name, count(*) AS row_count FROM shop_customers
UNION ALL SELECT 'products_raw', count(*) FROM shop_products
UNION ALL SELECT 'orders_raw', count(*) FROM shop_orders
UNION ALL SELECT 'payments_raw', count(*) FROM shop_payments
UNION ALL SELECT 'customers_clean', count(*) FROM customers_clean
UNION ALL SELECT 'products_clean', count(*) FROM products_clean
UNION ALL SELECT 'orders_clean', count(*) FROM orders_clean
UNION ALL SELECT 'payments_clean', count(*) FROM payments_clean
UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders
