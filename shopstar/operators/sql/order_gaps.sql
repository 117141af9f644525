SELECT customer_id, order_date, gap_days FROM (
    SELECT customer_id, order_date,
           CAST(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date ASC NULLS LAST)
                AS INTEGER) AS gap_days
    FROM shop_orders
)
WHERE gap_days > 90
