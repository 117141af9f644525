SELECT * FROM shop_orders WHERE order_date > current_date
