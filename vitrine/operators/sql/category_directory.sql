-- All categories by name (binary order), then id.
SELECT row_number() OVER (ORDER BY name COLLATE "binary", id) AS position,
       id AS category_id, name, slug, active, parent_id
FROM shop_categories
