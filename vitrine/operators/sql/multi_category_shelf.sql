-- Newest 4 (active product, linked category) pairs over three category slugs.
WITH pairs AS (
  SELECT p.id AS product_id, c.id AS category_id, c.slug AS category_slug, p.created_at,
         CASE WHEN p.compare_price IS NOT NULL AND p.compare_price <> 0 AND p.compare_price > p.price
              THEN CAST(round((p.compare_price - p.price) * 100 / p.compare_price, 0) AS INTEGER) END AS discount_percent
  FROM shop_products p JOIN shop_product_categories pc ON pc.product_id = p.id
  JOIN shop_categories c ON c.id = pc.category_id
  WHERE p.active AND c.slug IN ('ghibli', 'sanrio', 'pokemon'))
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, product_id, category_id) AS INTEGER) AS position,
       product_id, category_slug, discount_percent
FROM pairs ORDER BY created_at DESC NULLS LAST, product_id, category_id LIMIT 4
