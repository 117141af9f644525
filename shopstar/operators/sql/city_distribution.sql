-- uses: warehouse
SELECT city, total_customers, total_orders, total_revenue,
       CAST(CAST(((2 * abs(CAST((total_revenue) * 100 AS HUGEINT)) + (total_customers)) // (2 * (total_customers))) * sign((total_revenue)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(31, 2)) AS avg_revenue_per_customer
FROM (
    SELECT c.city, count(DISTINCT c.customer_id) AS total_customers, count(f.order_id) AS total_orders,
           CAST(coalesce(sum(f.revenue), 0) AS DECIMAL(31, 2)) AS total_revenue
    FROM dim_customers AS c LEFT JOIN fact_orders AS f ON f.customer_id = c.customer_id
    GROUP BY c.city
)
