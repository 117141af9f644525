-- uses: warehouse
SELECT p.category, CAST(sum(f.revenue) AS DECIMAL(31, 2)) AS total_revenue, count(*) AS total_orders
FROM fact_orders AS f JOIN dim_products AS p ON p.product_id = f.product_id
GROUP BY p.category
