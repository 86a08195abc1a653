-- Slugs derived from names of forms without a slug, with collisions.
WITH rows AS (
  SELECT seq, regexp_replace(
           regexp_replace(translate(lower(name), 'áàâãäéèêëíìîïóòôõöúùûüç', 'aaaaaeeeeiiiiooooouuuuc'),
                          '[^a-z0-9\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}-]', '', 'g'),
           '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}]+', '-', 'g') AS slug
  FROM product_requests WHERE op IN ('create', 'update') AND (slug IS NULL OR slug = '') AND name IS NOT NULL),
  counts AS (SELECT slug, count(*) AS n FROM rows GROUP BY slug)
SELECT r.seq, r.slug, (r.slug IN (SELECT slug FROM shop_products WHERE slug IS NOT NULL)) OR c.n > 1 AS collides
FROM rows r JOIN counts c USING (slug)
