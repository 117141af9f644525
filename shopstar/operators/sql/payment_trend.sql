SELECT payment_id, order_id, payment_date, amount,
       lead(payment_date) OVER w AS next_payment_date,
       lead(amount) OVER w AS next_payment_amount,
       CAST(lead(amount) OVER w - amount AS DECIMAL(11, 2)) AS payment_difference
FROM shop_payments
WINDOW w AS (ORDER BY payment_date ASC NULLS LAST, payment_id ASC)
