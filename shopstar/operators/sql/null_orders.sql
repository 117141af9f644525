SELECT * FROM shop_orders
WHERE customer_id IS NULL OR product_id IS NULL OR quantity IS NULL OR order_date IS NULL OR status IS NULL
