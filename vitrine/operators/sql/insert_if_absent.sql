-- Create forms inserted by slug when absent; existing rows win, then the lowest seq.
WITH batch AS (SELECT seq, slug, name FROM product_requests WHERE op = 'create' AND name IS NOT NULL AND slug IS NOT NULL),
     fresh AS (SELECT * FROM batch WHERE slug NOT IN (SELECT slug FROM shop_products WHERE slug IS NOT NULL)),
     firsts AS (SELECT slug, min(seq) AS seq FROM fresh GROUP BY slug),
     m AS (SELECT coalesce(max(id), 0) AS mx FROM shop_products)
SELECT id, slug, name, false AS inserted FROM shop_products
UNION ALL
SELECT m.mx + f.seq, f.slug, b.name, true FROM firsts f JOIN batch b USING (slug, seq), m
