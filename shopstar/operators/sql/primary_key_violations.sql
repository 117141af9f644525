SELECT table_name, key_value, CAST(row_count AS BIGINT) AS row_count FROM (
    SELECT 'shop_customers' AS table_name, customer_id AS key_value, count(*) AS row_count
    FROM shop_customers GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'shop_products', product_id, count(*)
    FROM shop_products GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'shop_orders', order_id, count(*)
    FROM shop_orders GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'shop_payments', payment_id, count(*)
    FROM shop_payments GROUP BY payment_id HAVING payment_id IS NULL OR count(*) > 1
)
