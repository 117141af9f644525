SELECT o.* FROM shop_orders AS o
WHERE NOT EXISTS (SELECT 1 FROM shop_products AS p WHERE p.product_id = o.product_id)
