-- Newest 6 active products linked to a category with slug 'ghibli'.
WITH p AS (
  SELECT * FROM shop_products
  WHERE active AND id IN (SELECT pc.product_id FROM shop_product_categories pc
                          JOIN shop_categories c ON c.id = pc.category_id WHERE c.slug = 'ghibli'))
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS position, id AS product_id,
       name, price,
       CASE WHEN compare_price IS NOT NULL AND compare_price <> 0 AND compare_price > price
            THEN CAST(round((compare_price - price) * 100 / compare_price, 0) AS INTEGER) END AS discount_percent
FROM p ORDER BY created_at DESC NULLS LAST, id LIMIT 6
