-- uses: warehouse
SELECT table_name, raw_rows, clean_rows, raw_rows - clean_rows AS dropped_rows FROM (
    SELECT 'customers' AS table_name, (SELECT count(*) FROM shop_customers) AS raw_rows,
           (SELECT count(*) FROM customers_clean) AS clean_rows
    UNION ALL SELECT 'products', (SELECT count(*) FROM shop_products), (SELECT count(*) FROM products_clean)
    UNION ALL SELECT 'orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM orders_clean)
    UNION ALL SELECT 'payments', (SELECT count(*) FROM shop_payments), (SELECT count(*) FROM payments_clean)
)
