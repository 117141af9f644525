SELECT child_table, fk_column, key_value, CAST(row_count AS BIGINT) AS row_count FROM (
    SELECT 'shop_orders' AS child_table, 'customer_id' AS fk_column, customer_id AS key_value, count(*) AS row_count
    FROM shop_orders AS o
    WHERE customer_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM shop_customers AS c WHERE c.customer_id = o.customer_id)
    GROUP BY customer_id
    UNION ALL
    SELECT 'shop_orders', 'product_id', product_id, count(*)
    FROM shop_orders AS o
    WHERE product_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM shop_products AS p WHERE p.product_id = o.product_id)
    GROUP BY product_id
    UNION ALL
    SELECT 'shop_payments', 'order_id', order_id, count(*)
    FROM shop_payments AS pay
    WHERE order_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM shop_orders AS o WHERE o.order_id = pay.order_id)
    GROUP BY order_id
)
