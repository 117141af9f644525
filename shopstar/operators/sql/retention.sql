SELECT acquired_customers, retained_customers, one_time_customers,
       CAST(CAST(((20000 * CAST((retained_customers) AS HUGEINT) + (nullif(acquired_customers, 0))) // (2 * (nullif(acquired_customers, 0)))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(5, 2)) AS retention_rate_percent
FROM (
    SELECT count(*) AS acquired_customers,
           count(*) FILTER (WHERE n >= 2) AS retained_customers,
           count(*) FILTER (WHERE n = 1) AS one_time_customers
    FROM (SELECT customer_id, count(*) AS n FROM shop_orders GROUP BY customer_id)
)
