SELECT pay.payment_id, o.order_date, pay.payment_date
FROM shop_payments AS pay JOIN shop_orders AS o ON o.order_id = pay.order_id
WHERE pay.payment_date < o.order_date
