-- uses: warehouse
SELECT c.customer_id, c.full_name, c.city,
       coalesce(t.fact_rows, 0) AS total_orders,
       CAST(coalesce(t.revenue_sum, 0) AS DECIMAL(31, 2)) AS total_spent,
       t.first_order_date,
       CAST(t.first_order_date - c.signup_date AS INTEGER) AS days_to_first_order,
       CAST(ntile(4) OVER (ORDER BY coalesce(t.revenue_sum, 0) DESC, c.customer_id ASC) AS INTEGER) AS spend_quartile,
       coalesce(t.fact_rows, 0) > 1 AS is_repeat
FROM dim_customers AS c LEFT JOIN customer_totals AS t ON t.customer_id = c.customer_id
