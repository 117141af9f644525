SELECT * FROM shop_payments
WHERE order_id IS NULL OR payment_date IS NULL OR amount IS NULL OR method IS NULL
