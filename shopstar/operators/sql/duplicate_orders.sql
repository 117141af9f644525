SELECT customer_id, product_id, quantity, order_date, status, count(*) AS count
FROM shop_orders GROUP BY customer_id, product_id, quantity, order_date, status HAVING count(*) > 1
