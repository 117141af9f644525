SELECT * FROM shop_orders WHERE quantity <= 0
