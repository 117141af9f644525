SELECT * FROM shop_products WHERE price <= 0
