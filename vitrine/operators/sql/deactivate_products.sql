-- Products named in deactivation requests become inactive.
SELECT p.id, CASE WHEN d.product_id IS NOT NULL THEN false ELSE p.active END AS active, p.updated_at
FROM shop_products p
LEFT JOIN (SELECT DISTINCT product_id FROM product_requests WHERE op = 'deactivate') d ON d.product_id = p.id
