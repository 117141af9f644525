-- uses: warehouse
SELECT method, count(*) AS late_payments, CAST(sum(amount) AS DECIMAL(20, 2)) AS late_amount,
       CAST(max(payment_date - order_date) AS INTEGER) AS max_days_late
FROM fact_orders
WHERE payment_date - order_date > 30
GROUP BY method
