-- Rows read per shop table.
SELECT 'shop_users' AS table_name, count(*) AS row_count FROM shop_users
UNION ALL SELECT 'shop_categories', count(*) FROM shop_categories
UNION ALL SELECT 'shop_products', count(*) FROM shop_products
UNION ALL SELECT 'shop_product_categories', count(*) FROM shop_product_categories
UNION ALL SELECT 'shop_product_variants', count(*) FROM shop_product_variants
UNION ALL SELECT 'shop_product_images', count(*) FROM shop_product_images
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'shop_order_items', count(*) FROM shop_order_items
