SELECT order_id, payment_date, amount, method, count(*) AS count
FROM shop_payments GROUP BY order_id, payment_date, amount, method HAVING count(*) > 1
