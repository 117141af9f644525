-- uses: warehouse
WITH ordered AS (
    SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month
    FROM orders_clean WHERE order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM dim_customers)
),
cohorts AS (SELECT customer_id, min(order_month) AS cohort_month FROM ordered GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, order_month,
       CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       CAST((20000 * count(DISTINCT customer_id) + cohort_size) // (2 * cohort_size) / 100 AS DECIMAL(5, 2))
           AS retention_percent
FROM ordered JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, order_month, cohort_size
