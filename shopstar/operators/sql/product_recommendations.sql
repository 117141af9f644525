-- uses: warehouse
WITH bought AS (
    SELECT DISTINCT customer_id, product_id FROM orders_clean
    WHERE customer_id IN (SELECT customer_id FROM dim_customers)
      AND product_id IN (SELECT product_id FROM dim_products)
),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS customers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY customers DESC, other_product_id) AS INTEGER) AS position
FROM pairs QUALIFY position <= 10
