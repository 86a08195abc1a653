-- Active products whose name, description or slug is LIKE '%totoro%', ASCII case folded.
SELECT id AS product_id, name, price,
       CASE WHEN compare_price IS NOT NULL AND compare_price <> 0 AND compare_price > price
            THEN CAST(round((compare_price - price) * 100 / compare_price, 0) AS INTEGER) END AS discount_percent,
       row_number() OVER (ORDER BY name COLLATE "binary", id) AS position
FROM shop_products
WHERE active AND (
  coalesce(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%totoro%', false)
  OR coalesce(translate(description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%totoro%', false)
  OR coalesce(translate(slug, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%totoro%', false))
