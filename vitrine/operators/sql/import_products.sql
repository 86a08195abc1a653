-- Product creation forms typed, validated and numbered above the existing ids.
WITH b AS (SELECT * FROM product_requests WHERE op = 'create'),
 t AS (
  SELECT b.*,
    TRY_CAST(round(TRY_CAST(NULLIF(regexp_extract(coalesce(price, ''), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS t_price,
    TRY_CAST(round(TRY_CAST(NULLIF(regexp_extract(coalesce(compare_price, ''), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS t_compare,
    TRY_CAST(round(TRY_CAST(NULLIF(regexp_extract(coalesce(weight, ''), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DECIMAL(38,18)), 3) AS DECIMAL(8,3)) AS t_weight,
    coalesce(TRY_CAST(NULLIF(regexp_extract(coalesce(stock, ''), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?[0-9]+)', 1), '') AS INTEGER), 0) AS t_stock,
    coalesce(active = 'on', false) AS t_active, coalesce(featured = 'on', false) AS t_featured
  FROM b),
 unknown AS (SELECT DISTINCT t.seq FROM t, unnest(t.category_ids) AS u(cid)
             WHERE cid IS NULL OR cid NOT IN (SELECT id FROM shop_categories WHERE id IS NOT NULL)),
 flagged AS (
  SELECT t.*, t.slug IN (SELECT slug FROM shop_products WHERE slug IS NOT NULL) AS taken,
         t.seq IN (SELECT seq FROM unknown) AS unknown_cat
  FROM t),
 winners AS (SELECT slug, min(seq) AS w FROM flagged
             WHERE name IS NOT NULL AND name <> '' AND slug IS NOT NULL AND slug <> '' AND NOT taken
               AND NOT unknown_cat AND t_price IS NOT NULL GROUP BY slug),
 reasoned AS (
  SELECT f.*, CASE WHEN name IS NULL OR name = '' THEN 'missing_name'
                   WHEN f.slug IS NULL OR f.slug = '' THEN 'missing_slug'
                   WHEN taken OR coalesce(w.w < f.seq, false) THEN 'duplicate_slug'
                   WHEN unknown_cat THEN 'unknown_category'
                   WHEN t_price IS NULL THEN 'bad_price' END AS reason
  FROM flagged f LEFT JOIN winners w ON w.slug = f.slug),
 m AS (SELECT coalesce(max(id), 0) AS mx FROM shop_products)
SELECT seq, reason IS NULL AS accepted, reason, t_price AS price, t_compare AS compare_price, t_stock AS stock,
       t_weight AS weight, t_active AS active, t_featured AS featured,
       CASE WHEN reason IS NULL THEN m.mx + seq END AS product_id
FROM reasoned, m
