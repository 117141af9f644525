SELECT * FROM shop_customers WHERE signup_date > current_date
