-- The five home-page shelves over one snapshot.
WITH p AS (
  SELECT *, CASE WHEN compare_price IS NOT NULL AND compare_price <> 0 AND compare_price > price
                 THEN CAST(round((compare_price - price) * 100 / compare_price, 0) AS INTEGER) END AS discount_percent
  FROM shop_products WHERE active),
 featured AS (SELECT 'featured' AS shelf, CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS position,
                     id AS product_id, discount_percent FROM p WHERE featured AND stock > 0
              ORDER BY created_at DESC NULLS LAST, id LIMIT 12),
 fresh AS (SELECT 'new', CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS INTEGER), id, discount_percent
           FROM p WHERE stock > 0 ORDER BY created_at DESC NULLS LAST, id LIMIT 8),
 best AS (SELECT 'best', CAST(row_number() OVER (ORDER BY stock, created_at DESC NULLS LAST, id) AS INTEGER), id, discount_percent
          FROM p WHERE stock > 0 ORDER BY stock, created_at DESC NULLS LAST, id LIMIT 8),
 cat AS (SELECT 'category', CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS INTEGER), id, discount_percent
         FROM p WHERE id IN (SELECT pc.product_id FROM shop_product_categories pc JOIN shop_categories c ON c.id = pc.category_id
                             WHERE c.slug = 'ghibli')
         ORDER BY created_at DESC NULLS LAST, id LIMIT 6),
 pairs AS (SELECT p.id, c.id AS cid, p.created_at, p.discount_percent FROM p
           JOIN shop_product_categories pc ON pc.product_id = p.id JOIN shop_categories c ON c.id = pc.category_id
           WHERE c.slug IN ('ghibli', 'sanrio', 'pokemon')),
 multi AS (SELECT 'multi', CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id, cid) AS INTEGER), id, discount_percent
           FROM pairs ORDER BY created_at DESC NULLS LAST, id, cid LIMIT 4)
SELECT * FROM featured UNION ALL SELECT * FROM fresh UNION ALL SELECT * FROM best
UNION ALL SELECT * FROM cat UNION ALL SELECT * FROM multi
