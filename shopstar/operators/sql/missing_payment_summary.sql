-- uses: warehouse
SELECT is_payment_missing, count(*) AS count FROM fact_orders GROUP BY is_payment_missing
