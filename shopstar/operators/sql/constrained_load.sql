WITH customers AS (
    SELECT customer_id AS row_key,
           greatest(length(rtrim(full_name, ' ')) - 100, length(rtrim(email, ' ')) - 150, length(rtrim(city, ' ')) - 100) > 0 AS too_long
    FROM shop_customers
),
products AS (
    SELECT product_id AS row_key, greatest(length(rtrim(title, ' ')) - 200, length(rtrim(category, ' ')) - 100) > 0 AS too_long
    FROM shop_products
),
orders AS (
    SELECT order_id AS row_key,
           CASE WHEN length(rtrim(status, ' ')) > 50 THEN 'length'
                WHEN customer_id NOT IN (SELECT row_key FROM customers WHERE too_long IS NOT TRUE) THEN 'parent'
                WHEN product_id NOT IN (SELECT row_key FROM products WHERE too_long IS NOT TRUE) THEN 'parent' END AS reason
    FROM shop_orders
),
payments AS (
    SELECT payment_id AS row_key,
           CASE WHEN length(rtrim(method, ' ')) > 50 THEN 'length'
                WHEN order_id NOT IN (SELECT row_key FROM orders WHERE reason IS NULL) THEN 'parent' END AS reason
    FROM shop_payments
)
SELECT 'shop_customers' AS table_name, row_key, 'length' AS reason FROM customers WHERE too_long
UNION ALL SELECT 'shop_products', row_key, 'length' FROM products WHERE too_long
UNION ALL SELECT 'shop_orders', row_key, reason FROM orders WHERE reason IS NOT NULL
UNION ALL SELECT 'shop_payments', row_key, reason FROM payments WHERE reason IS NOT NULL
UNION ALL SELECT 'shop_payments', row_key, 'key'
FROM (SELECT row_key, row_number() OVER (PARTITION BY row_key) AS copy FROM payments WHERE reason IS NULL) WHERE copy > 1
