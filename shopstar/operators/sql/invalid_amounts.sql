SELECT * FROM shop_payments WHERE amount <= 0
