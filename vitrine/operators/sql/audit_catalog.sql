-- One row per breach of the admin form rules.
SELECT 'shop_products' AS table_name, id, rule FROM (
  SELECT id, unnest(list_filter([
    CASE WHEN name IS NULL OR name = '' THEN 'name_required' END,
    CASE WHEN slug IS NULL OR slug = '' THEN 'slug_required' END,
    CASE WHEN price IS NULL THEN 'price_required' END,
    CASE WHEN stock IS NULL THEN 'stock_required' END,
    CASE WHEN price < 0 THEN 'price_negative' END,
    CASE WHEN compare_price < 0 THEN 'compare_price_negative' END,
    CASE WHEN stock < 0 THEN 'stock_negative' END,
    CASE WHEN weight < 0 THEN 'weight_negative' END,
    CASE WHEN length(meta_title) > 60 THEN 'meta_title_too_long' END,
    CASE WHEN length(meta_description) > 160 THEN 'meta_description_too_long' END], lambda x: x IS NOT NULL)) AS rule
  FROM shop_products)
UNION ALL
SELECT 'shop_categories', id, rule FROM (
  SELECT id, unnest(list_filter([
    CASE WHEN name IS NULL OR name = '' THEN 'name_required' END,
    CASE WHEN slug IS NULL OR slug = '' THEN 'slug_required' END], lambda x: x IS NOT NULL)) AS rule
  FROM shop_categories)
