-- Page 1 (12 rows) of active products in category 'promocoes', cheapest first.
WITH listing AS (
  SELECT p.id AS product_id, p.name, p.price, min(c.id) AS category_id,
         CASE WHEN p.compare_price IS NOT NULL AND p.compare_price <> 0 AND p.compare_price > p.price
              THEN CAST(round((p.compare_price - p.price) * 100 / p.compare_price, 0) AS INTEGER) END AS discount_percent
  FROM shop_products p JOIN shop_product_categories pc ON pc.product_id = p.id
  JOIN shop_categories c ON c.id = pc.category_id
  WHERE p.active AND c.slug = 'promocoes'
  GROUP BY p.id, p.name, p.price, p.compare_price)
SELECT row_number() OVER (ORDER BY price NULLS FIRST, product_id) AS position, product_id, name, price,
       discount_percent, 'promocoes' AS category_slug
FROM listing ORDER BY price NULLS FIRST, product_id LIMIT 12
