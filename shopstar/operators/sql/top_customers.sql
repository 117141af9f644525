-- uses: warehouse
-- A rank is one more than the number of customers with a higher spend; an unknown spend counts as highest.
WITH spend AS (
    SELECT customer_id, sum(revenue) AS spent FROM fact_orders
    WHERE customer_id IN (SELECT customer_id FROM dim_customers) GROUP BY customer_id
),
levels AS (SELECT spent, count(*) AS customers FROM spend GROUP BY spent),
ranked AS (
    SELECT own.spent, 1 + coalesce(sum(above.customers), 0) AS place
    FROM levels AS own
    LEFT JOIN levels AS above ON above.spent > own.spent OR (above.spent IS NULL AND own.spent IS NOT NULL)
    GROUP BY own.spent
)
SELECT customer_id, full_name, CAST(spend.spent AS DECIMAL(31, 2)) AS total_spent, CAST(place AS BIGINT) AS customer_rank
FROM spend JOIN ranked ON ranked.spent IS NOT DISTINCT FROM spend.spent JOIN dim_customers USING (customer_id)
WHERE place <= 5
