SELECT * FROM shop_payments WHERE payment_date > current_date
