SELECT * FROM shop_customers
WHERE full_name IS NULL OR email IS NULL OR city IS NULL OR signup_date IS NULL
