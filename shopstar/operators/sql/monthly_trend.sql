-- uses: warehouse
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS total_orders,
       CAST(sum(revenue) AS DECIMAL(31, 2)) AS total_revenue
FROM fact_orders GROUP BY 1
