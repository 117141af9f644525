SELECT table_name, row_key, column_name, length, CAST(max_length AS INTEGER) AS max_length FROM (
SELECT 'shop_customers' AS table_name, customer_id AS row_key, 'full_name' AS column_name,
       CAST(length(rtrim(full_name, ' ')) AS INTEGER) AS length, 100 AS max_length
FROM shop_customers WHERE length(rtrim(full_name, ' ')) > 100
UNION ALL
SELECT 'shop_customers' AS table_name, customer_id AS row_key, 'email' AS column_name,
       CAST(length(rtrim(email, ' ')) AS INTEGER) AS length, 150 AS max_length
FROM shop_customers WHERE length(rtrim(email, ' ')) > 150
UNION ALL
SELECT 'shop_customers' AS table_name, customer_id AS row_key, 'city' AS column_name,
       CAST(length(rtrim(city, ' ')) AS INTEGER) AS length, 100 AS max_length
FROM shop_customers WHERE length(rtrim(city, ' ')) > 100
UNION ALL
SELECT 'shop_products' AS table_name, product_id AS row_key, 'title' AS column_name,
       CAST(length(rtrim(title, ' ')) AS INTEGER) AS length, 200 AS max_length
FROM shop_products WHERE length(rtrim(title, ' ')) > 200
UNION ALL
SELECT 'shop_products' AS table_name, product_id AS row_key, 'category' AS column_name,
       CAST(length(rtrim(category, ' ')) AS INTEGER) AS length, 100 AS max_length
FROM shop_products WHERE length(rtrim(category, ' ')) > 100
UNION ALL
SELECT 'shop_orders' AS table_name, order_id AS row_key, 'status' AS column_name,
       CAST(length(rtrim(status, ' ')) AS INTEGER) AS length, 50 AS max_length
FROM shop_orders WHERE length(rtrim(status, ' ')) > 50
UNION ALL
SELECT 'shop_payments' AS table_name, payment_id AS row_key, 'method' AS column_name,
       CAST(length(rtrim(method, ' ')) AS INTEGER) AS length, 50 AS max_length
FROM shop_payments WHERE length(rtrim(method, ' ')) > 50
)
