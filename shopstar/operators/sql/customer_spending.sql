-- uses: warehouse
SELECT customer_id, full_name, coalesce(fact_rows, 0) AS total_orders, revenue_sum AS total_spent
FROM dim_customers LEFT JOIN customer_totals USING (customer_id)
