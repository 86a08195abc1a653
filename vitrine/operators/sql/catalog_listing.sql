-- Active products with discount and their lowest-id existing category.
WITH firsts AS (
  SELECT pc.product_id, min(pc.category_id) AS category_id
  FROM shop_product_categories pc JOIN shop_categories c ON c.id = pc.category_id
  GROUP BY pc.product_id)
SELECT p.id AS product_id, p.name, p.slug, p.price, p.compare_price,
       CASE WHEN p.compare_price IS NOT NULL AND p.compare_price <> 0 AND p.compare_price > p.price
            THEN CAST(round((p.compare_price - p.price) * 100 / p.compare_price, 0) AS INTEGER) END AS discount_percent,
       p.created_at, c.id AS category_id, c.name AS category_name, c.slug AS category_slug
FROM shop_products p LEFT JOIN firsts f ON f.product_id = p.id LEFT JOIN shop_categories c ON c.id = f.category_id
WHERE p.active
