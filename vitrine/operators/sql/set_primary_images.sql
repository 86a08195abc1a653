-- The latest known requested image of each product becomes its only primary.
WITH req AS (SELECT r.seq, r.image_id, i.product_id FROM product_requests r
             JOIN shop_product_images i ON i.id = r.image_id WHERE r.op = 'set_primary'),
     win AS (SELECT product_id, arg_max(image_id, seq) AS image_id FROM req GROUP BY product_id)
SELECT i.id AS image_id, i.product_id,
       CASE WHEN w.product_id IS NOT NULL THEN i.id = w.image_id ELSE i.is_primary END AS is_primary
FROM shop_product_images i LEFT JOIN win w ON w.product_id = i.product_id
