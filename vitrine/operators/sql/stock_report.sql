-- Four stock tierings per product; null stock is below every threshold but never 0.
SELECT id AS product_id, stock,
       CASE WHEN stock IS NULL OR stock <= 0 THEN 'out' WHEN stock = 1 THEN 'last'
            WHEN stock <= 3 THEN 'few' ELSE 'ok' END AS storefront_tier,
       CASE WHEN stock IS NULL OR stock <= 1 THEN 'last' WHEN stock <= 5 THEN 'few' ELSE 'ok' END AS cart_tier,
       CASE WHEN stock = 0 THEN 'out' WHEN stock IS NULL OR stock <= 5 THEN 'low' ELSE 'ok' END AS admin_tier,
       CASE WHEN stock = 0 THEN 'danger' WHEN stock IS NULL OR stock <= 2 THEN 'warning' ELSE 'ok' END AS dashboard_tier
FROM shop_products
