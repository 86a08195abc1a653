-- Every referenced product id resolved against the catalog.
WITH keys AS (
  SELECT product_id FROM shop_order_items WHERE product_id IS NOT NULL
  UNION SELECT product_id FROM cart_events WHERE product_id IS NOT NULL)
SELECT k.product_id, p.id IS NOT NULL AS found, p.active, p.slug
FROM keys k LEFT JOIN shop_products p ON p.id = k.product_id
