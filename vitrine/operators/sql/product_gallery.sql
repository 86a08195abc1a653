-- Ordered gallery of each active product, with one fallback image when none.
WITH act AS (SELECT id, name, image FROM shop_products WHERE active)
SELECT i.product_id,
       CAST(row_number() OVER (PARTITION BY i.product_id ORDER BY i.is_primary DESC NULLS LAST,
                               i.sort_order NULLS FIRST, i.id) AS INTEGER) AS position,
       i.id AS image_id, i.filename, i.alt_text, i.is_primary
FROM shop_product_images i JOIN act ON act.id = i.product_id
UNION ALL
SELECT act.id, 1, NULL, CASE WHEN act.image IS NOT NULL AND act.image <> '' THEN act.image ELSE 'placeholder.svg' END,
       act.name, true
FROM act WHERE NOT EXISTS (SELECT 1 FROM shop_product_images i WHERE i.product_id = act.id)
