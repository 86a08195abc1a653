-- Alt text of each image from its highest-seq request.
WITH latest AS (SELECT image_id, arg_max_null(alt_text, seq) AS alt_text FROM product_requests
                WHERE op = 'set_alt' AND image_id IS NOT NULL GROUP BY image_id)
SELECT i.id AS image_id, i.product_id, CASE WHEN l.image_id IS NOT NULL THEN l.alt_text ELSE i.alt_text END AS alt_text
FROM shop_product_images i LEFT JOIN latest l ON l.image_id = i.id
