-- uses: warehouse
-- Of n customers each segment gets q = n // 4, and the first r = n % 4 segments get one more.
WITH spend AS (SELECT customer_id, sum(revenue) AS revenue FROM fact_orders GROUP BY customer_id),
placed AS (
    SELECT customer_id, full_name, CAST(coalesce(revenue, 0) AS DECIMAL(31, 2)) AS total_spent,
           row_number() OVER (ORDER BY coalesce(revenue, 0) DESC, customer_id) - 1 AS p,
           count(*) OVER () // 4 AS q, count(*) OVER () % 4 AS r
    FROM dim_customers LEFT JOIN spend USING (customer_id)
)
SELECT customer_id, full_name, total_spent,
       CAST(1 + CASE WHEN p < r * (q + 1) THEN p // (q + 1) ELSE r + (p - r * (q + 1)) // q END AS INTEGER) AS spend_quartile
FROM placed
