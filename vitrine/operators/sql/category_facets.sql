-- Distinct active products per active category, zeros kept.
WITH counts AS (
  SELECT pc.category_id, count(DISTINCT pc.product_id) AS n
  FROM shop_product_categories pc JOIN shop_products p ON p.id = pc.product_id AND p.active
  GROUP BY pc.category_id)
SELECT c.id AS category_id, c.name, c.slug, coalesce(n, 0) AS product_count,
       row_number() OVER (ORDER BY c.name COLLATE "binary", c.id) AS position
FROM shop_categories c LEFT JOIN counts ON counts.category_id = c.id
WHERE c.active
