-- Every product with comma-joined category names, newest first.
WITH names AS (
  SELECT pc.product_id, string_agg(c.name, ',' ORDER BY c.name COLLATE "binary", c.id) AS category_names
  FROM shop_product_categories pc JOIN shop_categories c ON c.id = pc.category_id
  GROUP BY pc.product_id)
SELECT p.id AS product_id, p.name, names.category_names,
       row_number() OVER (ORDER BY p.created_at DESC NULLS LAST, p.id) AS position
FROM shop_products p LEFT JOIN names ON names.product_id = p.id
