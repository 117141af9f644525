SELECT title, category, price, count(*) AS count
FROM shop_products GROUP BY title, category, price HAVING count(*) > 1
