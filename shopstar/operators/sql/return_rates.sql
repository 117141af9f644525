-- uses: warehouse
SELECT title, total_orders, returned_orders, CAST(CAST(((20000 * CAST((returned_orders) AS HUGEINT) + (total_orders)) // (2 * (total_orders))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(5, 2)) AS return_rate_percent
FROM (
    SELECT p.title, count(*) AS total_orders, count(*) FILTER (WHERE f.status = 'returned') AS returned_orders
    FROM fact_orders AS f JOIN dim_products AS p ON p.product_id = f.product_id
    GROUP BY p.title
)
WHERE total_orders >= 3
