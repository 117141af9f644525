SELECT email, count(*) AS count FROM shop_customers GROUP BY email HAVING count(*) > 1
