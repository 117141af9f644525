-- uses: warehouse
WITH prices AS (SELECT product_id, sum(price) AS price FROM products_clean GROUP BY product_id),
paid AS (
    SELECT order_id, sum(amount) AS paid
    FROM (SELECT DISTINCT payment_id, order_id, amount FROM payments_clean) GROUP BY order_id
)
SELECT c.customer_id, c.full_name,
       (SELECT count(*) FROM orders_clean AS o WHERE o.customer_id = c.customer_id) AS total_orders,
       CAST(s.spent AS DECIMAL(31, 2)) AS total_spent,
       CAST(d.spent AS DECIMAL(31, 2)) AS completed_spent,
       CAST(m.paid AS DECIMAL(31, 2)) AS completed_paid,
       CAST(coalesce(d.spent, 0) - coalesce(m.paid, 0) AS DECIMAL(32, 2)) AS shortfall
FROM dim_customers AS c
LEFT JOIN (SELECT customer_id, sum(quantity * price) AS spent
           FROM orders_clean JOIN prices USING (product_id) GROUP BY customer_id) AS s USING (customer_id)
LEFT JOIN (SELECT customer_id, sum(quantity * price) AS spent
           FROM orders_clean JOIN prices USING (product_id) WHERE status = 'completed' GROUP BY customer_id) AS d
    USING (customer_id)
LEFT JOIN (SELECT customer_id, sum(paid) AS paid
           FROM (SELECT DISTINCT order_id, customer_id FROM orders_clean WHERE status = 'completed')
           JOIN paid USING (order_id) GROUP BY customer_id) AS m
    USING (customer_id)
