-- uses: warehouse
SELECT total_customers, repeat_customers,
       CAST(CAST(((20000 * CAST((repeat_customers) AS HUGEINT) + (nullif(total_customers, 0))) // (2 * (nullif(total_customers, 0)))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(5, 2)) AS repeat_purchase_rate_percent
FROM (
    SELECT count(*) AS total_customers, count(*) FILTER (WHERE n > 1) AS repeat_customers
    FROM (SELECT customer_id, count(*) AS n FROM fact_orders GROUP BY customer_id)
)
