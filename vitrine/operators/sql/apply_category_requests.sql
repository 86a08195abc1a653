-- Categories after the whole request log.
WITH r AS (
  SELECT * REPLACE (CASE WHEN op = 'create' AND coalesce(slug, '') = '' THEN regexp_replace(regexp_replace(
      translate(lower(name), 'áàâãäéèêëíìîïóòôõöúùûüç', 'aaaaaeeeeiiiiooooouuuuc'), '[^a-z0-9\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\-]', '', 'g'), '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '-', 'g')
      ELSE slug END AS slug),
    CASE WHEN op = 'create' THEN 'request:' || seq ELSE 'category:' || category_id END AS ref
  FROM category_requests),
 checked AS (
  SELECT *, CASE
    WHEN op IN ('update', 'delete') AND (category_id IS NULL OR category_id NOT IN (SELECT id FROM shop_categories)) THEN 'unknown_category'
    WHEN op = 'delete' AND category_id IN (SELECT category_id FROM shop_product_categories) THEN 'has_products'
    WHEN op = 'delete' AND category_id IN (SELECT parent_id FROM shop_categories WHERE parent_id <> id) THEN 'has_children'
    WHEN op = 'delete' THEN NULL
    WHEN op NOT IN ('create', 'update') THEN 'unknown_op'
    WHEN coalesce(name, '') = '' THEN 'missing_name'
    WHEN coalesce(slug, '') = '' THEN 'missing_slug'
    WHEN EXISTS (SELECT 1 FROM shop_categories c WHERE c.slug = r.slug AND 'category:' || c.id <> r.ref) THEN 'duplicate_slug' END AS reason
  FROM r),
 owners AS (SELECT slug, arg_min(ref, seq) AS owner FROM checked WHERE reason IS NULL AND op <> 'delete' GROUP BY slug),
 ok AS (SELECT c.* FROM checked c LEFT JOIN owners o ON o.slug = c.slug WHERE reason IS NULL AND (op = 'delete' OR owner = ref)),
 edits AS (SELECT * FROM ok WHERE op = 'update' QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY seq DESC) = 1)
SELECT 'category:' || c.id AS ref, CASE WHEN e.seq IS NULL THEN c.name ELSE e.name END AS name,
       CASE WHEN e.seq IS NULL THEN c.slug ELSE e.slug END AS slug,
       CASE WHEN e.seq IS NULL THEN c.description ELSE nullif(e.description, '') END AS description,
       CASE WHEN e.seq IS NULL THEN c.active ELSE coalesce(e.active <> '', false) END AS active
FROM shop_categories c LEFT JOIN edits e ON e.category_id = c.id
WHERE c.id NOT IN (SELECT category_id FROM ok WHERE op = 'delete')
UNION ALL SELECT ref, name, slug, nullif(description, ''), true FROM ok WHERE op = 'create'
