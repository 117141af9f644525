-- uses: warehouse
SELECT c.customer_id, c.full_name, c.signup_date, t.first_order_date,
       CAST(t.first_order_date - c.signup_date AS INTEGER) AS days_to_first_order
FROM dim_customers AS c JOIN customer_totals AS t ON t.customer_id = c.customer_id
