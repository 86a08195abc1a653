-- Active products at or below 5 in stock, lowest first, first 10.
SELECT row_number() OVER (ORDER BY stock, id) AS position, id AS product_id, name, stock
FROM shop_products WHERE active AND stock <= 5
ORDER BY stock, id LIMIT 10
