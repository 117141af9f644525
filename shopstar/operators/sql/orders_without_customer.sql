SELECT o.* FROM shop_orders AS o
WHERE NOT EXISTS (SELECT 1 FROM shop_customers AS c WHERE c.customer_id = o.customer_id)
