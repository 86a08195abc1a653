-- One badge per product by priority and a description cut to 100 code points.
SELECT id AS product_id,
       CASE WHEN stock IS NULL OR stock <= 0 THEN 'sold_out'
            WHEN compare_price IS NOT NULL AND compare_price <> 0 AND compare_price > price
                 AND round((compare_price - price) * 100 / compare_price, 0) > 0 THEN 'discount'
            WHEN price = 0 THEN 'free' END AS badge,
       CASE WHEN description IS NULL OR description = '' THEN NULL
            WHEN length(description) <= 100 THEN description
            ELSE substring(description, 1, 100) || '...' END AS short_description
FROM shop_products
