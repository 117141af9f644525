-- Cleaned tables and the order fact, as CTEs shared by the report queries.
customers_clean AS (
    SELECT customer_id,
           trim(full_name, ' ') AS full_name,
           lower(trim(email, ' ')) AS email,
           CASE WHEN city IS NOT NULL THEN array_to_string(
               list_transform(
                   regexp_extract_all(trim(city, ' '), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
                   lambda w: CASE WHEN regexp_matches(w, '^[\p{L}\p{N}]')
                             THEN upper(substring(w, 1, 1)) || lower(substring(w, 2))
                             ELSE w END),
               '') END AS city,
           signup_date
    FROM shop_customers
),
products_clean AS (
    SELECT product_id, trim(title, ' ') AS title, lower(trim(category, ' ')) AS category, price
    FROM shop_products
    WHERE price > 0
),
orders_clean AS (
    SELECT order_id, customer_id, product_id, quantity, order_date, lower(trim(status, ' ')) AS status
    FROM shop_orders
    WHERE quantity > 0
),
payments_clean AS (
    SELECT payment_id, order_id, payment_date, amount, lower(trim(method, ' ')) AS method
    FROM shop_payments
    WHERE amount > 0
),
dim_customers AS (SELECT * FROM customers_clean),
dim_products AS (SELECT * FROM products_clean),
fact_orders AS (
    SELECT o.order_id, o.customer_id, o.product_id, o.quantity, o.order_date, o.status,
           pay.payment_date, pay.amount, pay.method,
           CAST(o.quantity * pr.price AS DECIMAL(21, 2)) AS revenue,
           (pay.amount IS NULL AND o.status = 'completed') AS is_payment_missing
    FROM orders_clean AS o
    LEFT JOIN payments_clean AS pay ON pay.order_id = o.order_id
    LEFT JOIN products_clean AS pr ON pr.product_id = o.product_id
),
customer_totals AS (
    SELECT customer_id, count(*) AS fact_rows, CAST(sum(revenue) AS DECIMAL(31, 2)) AS revenue_sum,
           min(order_date) AS first_order_date
    FROM fact_orders
    GROUP BY customer_id
)
