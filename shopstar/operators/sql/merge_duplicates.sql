-- uses: warehouse
SELECT 'customer' AS entity, customer_id AS old_key, first_id AS kept_key
FROM (SELECT customer_id, min(customer_id) OVER (PARTITION BY email) AS first_id FROM dim_customers WHERE email <> '')
WHERE customer_id <> first_id
UNION ALL
SELECT 'product', product_id, first_id
FROM (
    SELECT product_id, min(product_id) OVER (PARTITION BY title, category, price) AS first_id
    FROM dim_products WHERE title <> '' AND category <> '' AND price IS NOT NULL
)
WHERE product_id <> first_id
