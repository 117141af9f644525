-- uses: warehouse
WITH prices AS (SELECT product_id, sum(price) AS price FROM products_clean GROUP BY product_id),
paid AS (
    SELECT order_id, sum(amount) AS paid
    FROM (SELECT DISTINCT payment_id, order_id, amount FROM payments_clean) GROUP BY order_id
)
, monthly AS (
    SELECT order_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, status,
           count(*) AS orders, sum(quantity * price) AS revenue
    FROM orders_clean LEFT JOIN prices USING (product_id) GROUP BY ALL
)
SELECT order_month, status, CAST(sum(orders) AS BIGINT) AS total_orders,
       CAST(sum(revenue) AS DECIMAL(31, 2)) AS total_revenue,
       CAST(sum(paid) AS DECIMAL(31, 2)) AS total_paid,
       CAST(coalesce(sum(orders) FILTER (WHERE paid IS NULL), 0) AS BIGINT) AS unpaid_orders
FROM monthly LEFT JOIN paid USING (order_id) GROUP BY order_month, status
