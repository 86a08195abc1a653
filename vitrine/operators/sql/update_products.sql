-- Latest valid edit form per product overwrites the twelve form fields.
WITH e AS (SELECT * FROM product_requests WHERE op = 'update' AND product_id IN (SELECT id FROM shop_products)),
 t AS (
  SELECT e.*,
    TRY_CAST(round(TRY_CAST(NULLIF(regexp_extract(coalesce(price, ''), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS t_price,
    TRY_CAST(round(TRY_CAST(NULLIF(regexp_extract(coalesce(compare_price, ''), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS t_compare,
    TRY_CAST(round(TRY_CAST(NULLIF(regexp_extract(coalesce(weight, ''), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DECIMAL(38,18)), 3) AS DECIMAL(8,3)) AS t_weight,
    coalesce(TRY_CAST(NULLIF(regexp_extract(coalesce(stock, ''), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?[0-9]+)', 1), '') AS INTEGER), 0) AS t_stock,
    coalesce(active = 'on', false) AS t_active, coalesce(featured = 'on', false) AS t_featured
  FROM e),
 valid AS (
  SELECT * FROM t
  WHERE name IS NOT NULL AND name <> '' AND slug IS NOT NULL AND slug <> '' AND t_price IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.slug = t.slug AND p.id <> t.product_id)),
 latest AS (
  SELECT product_id, arg_max({'name': name, 'slug': slug, 'description': description, 'price': t_price,
                              'compare_price': t_compare, 'sku': NULLIF(sku, ''), 'stock': t_stock,
                              'weight': t_weight, 'active': t_active, 'featured': t_featured,
                              'meta_title': NULLIF(meta_title, ''), 'meta_description': NULLIF(meta_description, '')},
                             seq) AS f
  FROM valid GROUP BY product_id)
SELECT p.id,
       CASE WHEN l.f IS NOT NULL THEN l.f.name ELSE p.name END AS name,
       CASE WHEN l.f IS NOT NULL THEN l.f.slug ELSE p.slug END AS slug,
       CASE WHEN l.f IS NOT NULL THEN l.f.description ELSE p.description END AS description,
       CASE WHEN l.f IS NOT NULL THEN l.f.price ELSE p.price END AS price,
       CASE WHEN l.f IS NOT NULL THEN l.f.compare_price ELSE p.compare_price END AS compare_price,
       CASE WHEN l.f IS NOT NULL THEN l.f.sku ELSE p.sku END AS sku,
       CASE WHEN l.f IS NOT NULL THEN l.f.stock ELSE p.stock END AS stock,
       CASE WHEN l.f IS NOT NULL THEN l.f.weight ELSE p.weight END AS weight,
       CASE WHEN l.f IS NOT NULL THEN l.f.active ELSE p.active END AS active,
       CASE WHEN l.f IS NOT NULL THEN l.f.featured ELSE p.featured END AS featured,
       CASE WHEN l.f IS NOT NULL THEN l.f.meta_title ELSE p.meta_title END AS meta_title,
       CASE WHEN l.f IS NOT NULL THEN l.f.meta_description ELSE p.meta_description END AS meta_description,
       CASE WHEN l.f IS NOT NULL THEN TIMESTAMPTZ '2026-07-01 00:00:00+00' ELSE p.updated_at END AS updated_at
FROM shop_products p LEFT JOIN latest l ON l.product_id = p.id
