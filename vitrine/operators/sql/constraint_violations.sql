-- Primary-key, not-null, unique and foreign-key breaches of the shop tables.
SELECT 'shop_users' AS table_name, 'primary_key' AS rule, CAST(id AS VARCHAR) AS row_key FROM shop_users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'shop_categories' AS table_name, 'primary_key' AS rule, CAST(id AS VARCHAR) AS row_key FROM shop_categories WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'shop_products' AS table_name, 'primary_key' AS rule, CAST(id AS VARCHAR) AS row_key FROM shop_products WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'shop_product_categories' AS table_name, 'primary_key' AS rule, CAST(product_id AS VARCHAR) || ',' || CAST(category_id AS VARCHAR) AS row_key FROM shop_product_categories WHERE product_id IS NOT NULL AND category_id IS NOT NULL GROUP BY product_id, category_id HAVING count(*) > 1
UNION ALL
SELECT 'shop_product_variants' AS table_name, 'primary_key' AS rule, CAST(id AS VARCHAR) AS row_key FROM shop_product_variants WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'shop_product_images' AS table_name, 'primary_key' AS rule, CAST(id AS VARCHAR) AS row_key FROM shop_product_images WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'shop_orders' AS table_name, 'primary_key' AS rule, CAST(id AS VARCHAR) AS row_key FROM shop_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'shop_order_items' AS table_name, 'primary_key' AS rule, CAST(id AS VARCHAR) AS row_key FROM shop_order_items WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'shop_users', 'not_null:id', CAST(id AS VARCHAR) FROM shop_users WHERE id IS NULL
UNION ALL
SELECT 'shop_users', 'not_null:name', CAST(id AS VARCHAR) FROM shop_users WHERE name IS NULL
UNION ALL
SELECT 'shop_users', 'not_null:email', CAST(id AS VARCHAR) FROM shop_users WHERE email IS NULL
UNION ALL
SELECT 'shop_categories', 'not_null:id', CAST(id AS VARCHAR) FROM shop_categories WHERE id IS NULL
UNION ALL
SELECT 'shop_categories', 'not_null:name', CAST(id AS VARCHAR) FROM shop_categories WHERE name IS NULL
UNION ALL
SELECT 'shop_categories', 'not_null:slug', CAST(id AS VARCHAR) FROM shop_categories WHERE slug IS NULL
UNION ALL
SELECT 'shop_products', 'not_null:id', CAST(id AS VARCHAR) FROM shop_products WHERE id IS NULL
UNION ALL
SELECT 'shop_products', 'not_null:name', CAST(id AS VARCHAR) FROM shop_products WHERE name IS NULL
UNION ALL
SELECT 'shop_products', 'not_null:slug', CAST(id AS VARCHAR) FROM shop_products WHERE slug IS NULL
UNION ALL
SELECT 'shop_products', 'not_null:price', CAST(id AS VARCHAR) FROM shop_products WHERE price IS NULL
UNION ALL
SELECT 'shop_product_variants', 'not_null:id', CAST(id AS VARCHAR) FROM shop_product_variants WHERE id IS NULL
UNION ALL
SELECT 'shop_product_variants', 'not_null:product_id', CAST(id AS VARCHAR) FROM shop_product_variants WHERE product_id IS NULL
UNION ALL
SELECT 'shop_product_variants', 'not_null:name', CAST(id AS VARCHAR) FROM shop_product_variants WHERE name IS NULL
UNION ALL
SELECT 'shop_product_variants', 'not_null:value', CAST(id AS VARCHAR) FROM shop_product_variants WHERE value IS NULL
UNION ALL
SELECT 'shop_product_images', 'not_null:id', CAST(id AS VARCHAR) FROM shop_product_images WHERE id IS NULL
UNION ALL
SELECT 'shop_product_images', 'not_null:product_id', CAST(id AS VARCHAR) FROM shop_product_images WHERE product_id IS NULL
UNION ALL
SELECT 'shop_product_images', 'not_null:filename', CAST(id AS VARCHAR) FROM shop_product_images WHERE filename IS NULL
UNION ALL
SELECT 'shop_orders', 'not_null:id', CAST(id AS VARCHAR) FROM shop_orders WHERE id IS NULL
UNION ALL
SELECT 'shop_orders', 'not_null:total', CAST(id AS VARCHAR) FROM shop_orders WHERE total IS NULL
UNION ALL
SELECT 'shop_order_items', 'not_null:id', CAST(id AS VARCHAR) FROM shop_order_items WHERE id IS NULL
UNION ALL
SELECT 'shop_order_items', 'not_null:order_id', CAST(id AS VARCHAR) FROM shop_order_items WHERE order_id IS NULL
UNION ALL
SELECT 'shop_order_items', 'not_null:product_id', CAST(id AS VARCHAR) FROM shop_order_items WHERE product_id IS NULL
UNION ALL
SELECT 'shop_order_items', 'not_null:quantity', CAST(id AS VARCHAR) FROM shop_order_items WHERE quantity IS NULL
UNION ALL
SELECT 'shop_order_items', 'not_null:price', CAST(id AS VARCHAR) FROM shop_order_items WHERE price IS NULL
UNION ALL
SELECT 'shop_users', 'unique:email', CAST(email AS VARCHAR) FROM shop_users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'shop_categories', 'unique:slug', CAST(slug AS VARCHAR) FROM shop_categories WHERE slug IS NOT NULL GROUP BY slug HAVING count(*) > 1
UNION ALL
SELECT 'shop_products', 'unique:slug', CAST(slug AS VARCHAR) FROM shop_products WHERE slug IS NOT NULL GROUP BY slug HAVING count(*) > 1
UNION ALL
SELECT 'shop_orders', 'unique:order_number', CAST(order_number AS VARCHAR) FROM shop_orders WHERE order_number IS NOT NULL GROUP BY order_number HAVING count(*) > 1
UNION ALL
SELECT 'shop_categories', 'foreign_key:parent_id', CAST(id AS VARCHAR) FROM shop_categories WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM shop_categories WHERE id IS NOT NULL)
UNION ALL
SELECT 'shop_product_categories', 'foreign_key:product_id', CAST(product_id AS VARCHAR) || ',' || CAST(category_id AS VARCHAR) FROM shop_product_categories WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM shop_products WHERE id IS NOT NULL)
UNION ALL
SELECT 'shop_product_categories', 'foreign_key:category_id', CAST(product_id AS VARCHAR) || ',' || CAST(category_id AS VARCHAR) FROM shop_product_categories WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM shop_categories WHERE id IS NOT NULL)
UNION ALL
SELECT 'shop_product_variants', 'foreign_key:product_id', CAST(id AS VARCHAR) FROM shop_product_variants WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM shop_products WHERE id IS NOT NULL)
UNION ALL
SELECT 'shop_product_images', 'foreign_key:product_id', CAST(id AS VARCHAR) FROM shop_product_images WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM shop_products WHERE id IS NOT NULL)
UNION ALL
SELECT 'shop_orders', 'foreign_key:user_id', CAST(id AS VARCHAR) FROM shop_orders WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM shop_users WHERE id IS NOT NULL)
UNION ALL
SELECT 'shop_order_items', 'foreign_key:order_id', CAST(id AS VARCHAR) FROM shop_order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)
UNION ALL
SELECT 'shop_order_items', 'foreign_key:product_id', CAST(id AS VARCHAR) FROM shop_order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM shop_products WHERE id IS NOT NULL)
UNION ALL
SELECT 'shop_order_items', 'foreign_key:variant_id', CAST(id AS VARCHAR) FROM shop_order_items WHERE variant_id IS NOT NULL AND variant_id NOT IN (SELECT id FROM shop_product_variants WHERE id IS NOT NULL)
