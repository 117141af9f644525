-- uses: warehouse
SELECT category, status, order_count,
       CAST(CAST(((20000 * CAST((order_count) AS HUGEINT) + (category_rows)) // (2 * (category_rows))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(5, 2)) AS status_share_percent
FROM (
    SELECT p.category, f.status, count(*) AS order_count,
           sum(count(*)) OVER (PARTITION BY p.category) AS category_rows
    FROM fact_orders AS f JOIN dim_products AS p ON p.product_id = f.product_id
    GROUP BY p.category, f.status
)
