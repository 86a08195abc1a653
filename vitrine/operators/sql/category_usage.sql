-- Links per category, deletability and a 50-code-point description.
WITH links AS (SELECT category_id, count(*) AS n FROM shop_product_categories GROUP BY category_id)
SELECT c.id AS category_id, c.name, coalesce(l.n, 0) AS link_count, coalesce(l.n, 0) = 0 AS deletable,
       CASE WHEN c.description IS NULL OR c.description = '' THEN NULL
            WHEN length(c.description) <= 50 THEN c.description
            ELSE substring(c.description, 1, 50) || '...' END AS short_description,
       row_number() OVER (ORDER BY c.name COLLATE "binary", c.id) AS position
FROM shop_categories c LEFT JOIN links l ON l.category_id = c.id
