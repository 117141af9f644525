-- uses: warehouse
SELECT p.title, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(f.revenue) AS DECIMAL(31, 2)) AS total_revenue
FROM fact_orders AS f JOIN dim_products AS p ON p.product_id = f.product_id
GROUP BY p.title
ORDER BY total_quantity DESC, p.title ASC NULLS LAST
LIMIT 10
