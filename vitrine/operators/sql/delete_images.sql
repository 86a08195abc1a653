-- Images left after deletions; a lost primary promotes the lowest sort_order.
WITH gone AS (SELECT DISTINCT image_id FROM product_requests WHERE op = 'delete_image' AND image_id IS NOT NULL),
     kept AS (SELECT * FROM shop_product_images WHERE id NOT IN (SELECT image_id FROM gone)),
     lost AS (SELECT DISTINCT product_id FROM shop_product_images
              WHERE id IN (SELECT image_id FROM gone) AND is_primary),
     pick AS (SELECT product_id, arg_min(id, (sort_order IS NOT NULL, sort_order, id)) AS id
              FROM kept WHERE product_id IN (SELECT product_id FROM lost) GROUP BY product_id)
SELECT k.id AS image_id, k.product_id, CASE WHEN k.id IN (SELECT id FROM pick) THEN true ELSE k.is_primary END AS is_primary
FROM kept k
