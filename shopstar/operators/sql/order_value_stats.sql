-- uses: warehouse
SELECT CAST(CAST(((2 * abs(CAST((s) * 100 AS HUGEINT)) + (n)) // (2 * (n))) * sign((s)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(31, 2)) AS average_order_value, minimum_order, maximum_order FROM (
    SELECT sum(revenue) AS s, nullif(count(revenue), 0) AS n, min(revenue) AS minimum_order, max(revenue) AS maximum_order
    FROM fact_orders
)
