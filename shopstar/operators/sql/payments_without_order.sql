SELECT pay.* FROM shop_payments AS pay
WHERE NOT EXISTS (SELECT 1 FROM shop_orders AS o WHERE o.order_id = pay.order_id)
