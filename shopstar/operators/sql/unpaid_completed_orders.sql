-- uses: warehouse
SELECT order_id, customer_id, status, amount FROM fact_orders
WHERE status = 'completed' AND amount IS NULL
