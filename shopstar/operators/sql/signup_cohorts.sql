-- uses: warehouse
SELECT signup_month, customers, total_revenue, CAST(CAST(((2 * abs(CAST((total_revenue) * 100 AS HUGEINT)) + (customers)) // (2 * (customers))) * sign((total_revenue)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(31, 2)) AS avg_revenue_per_customer
FROM (
    SELECT CAST(date_trunc('month', c.signup_date) AS DATE) AS signup_month,
           count(DISTINCT c.customer_id) AS customers,
           CAST(coalesce(sum(f.revenue), 0) AS DECIMAL(31, 2)) AS total_revenue
    FROM dim_customers AS c LEFT JOIN fact_orders AS f ON f.customer_id = c.customer_id
    GROUP BY 1
)
