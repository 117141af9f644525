-- uses: warehouse
SELECT method, count(*) AS total_transactions, CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount
FROM fact_orders GROUP BY method
