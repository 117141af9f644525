SELECT check_name, checked_table, CAST(findings AS BIGINT) AS findings FROM (
    SELECT 'null_customers' AS check_name, 'shop_customers' AS checked_table,
           (SELECT count(*) FROM shop_customers
            WHERE full_name IS NULL OR email IS NULL OR city IS NULL OR signup_date IS NULL) AS findings
    UNION ALL SELECT 'null_orders', 'shop_orders', (SELECT count(*) FROM shop_orders
        WHERE customer_id IS NULL OR product_id IS NULL OR quantity IS NULL OR order_date IS NULL OR status IS NULL)
    UNION ALL SELECT 'null_payments', 'shop_payments', (SELECT count(*) FROM shop_payments
        WHERE order_id IS NULL OR payment_date IS NULL OR amount IS NULL OR method IS NULL)
    UNION ALL SELECT 'duplicate_emails', 'shop_customers', (SELECT count(*) FROM (
        SELECT email FROM shop_customers GROUP BY email HAVING count(*) > 1))
    UNION ALL SELECT 'duplicate_products', 'shop_products', (SELECT count(*) FROM (
        SELECT 1 FROM shop_products GROUP BY title, category, price HAVING count(*) > 1))
    UNION ALL SELECT 'duplicate_orders', 'shop_orders', (SELECT count(*) FROM (
        SELECT 1 FROM shop_orders GROUP BY customer_id, product_id, quantity, order_date, status HAVING count(*) > 1))
    UNION ALL SELECT 'duplicate_payments', 'shop_payments', (SELECT count(*) FROM (
        SELECT 1 FROM shop_payments GROUP BY order_id, payment_date, amount, method HAVING count(*) > 1))
    UNION ALL SELECT 'invalid_quantities', 'shop_orders', (SELECT count(*) FROM shop_orders WHERE quantity <= 0)
    UNION ALL SELECT 'invalid_prices', 'shop_products', (SELECT count(*) FROM shop_products WHERE price <= 0)
    UNION ALL SELECT 'invalid_amounts', 'shop_payments', (SELECT count(*) FROM shop_payments WHERE amount <= 0)
    UNION ALL SELECT 'orders_without_customer', 'shop_orders', (SELECT count(*) FROM shop_orders AS o
        WHERE NOT EXISTS (SELECT 1 FROM shop_customers AS c WHERE c.customer_id = o.customer_id))
    UNION ALL SELECT 'orders_without_product', 'shop_orders', (SELECT count(*) FROM shop_orders AS o
        WHERE NOT EXISTS (SELECT 1 FROM shop_products AS p WHERE p.product_id = o.product_id))
    UNION ALL SELECT 'payments_without_order', 'shop_payments', (SELECT count(*) FROM shop_payments AS pay
        WHERE NOT EXISTS (SELECT 1 FROM shop_orders AS o WHERE o.order_id = pay.order_id))
    UNION ALL SELECT 'payments_before_order', 'shop_payments', (SELECT count(*) FROM shop_payments AS pay
        JOIN shop_orders AS o ON o.order_id = pay.order_id WHERE pay.payment_date < o.order_date)
    UNION ALL SELECT 'future_orders', 'shop_orders', (SELECT count(*) FROM shop_orders WHERE order_date > current_date)
    UNION ALL SELECT 'future_payments', 'shop_payments',
        (SELECT count(*) FROM shop_payments WHERE payment_date > current_date)
    UNION ALL SELECT 'future_signups', 'shop_customers',
        (SELECT count(*) FROM shop_customers WHERE signup_date > current_date)
)
