-- Category ids and admin-ordered image ids of every product.
WITH c AS (SELECT product_id, list(category_id ORDER BY category_id) AS ids FROM shop_product_categories GROUP BY 1),
     i AS (SELECT product_id,
                  list(id ORDER BY sort_order NULLS FIRST,
                       CASE WHEN is_primary THEN 0 WHEN NOT is_primary THEN 1 ELSE 2 END, id) AS ids
           FROM shop_product_images GROUP BY 1)
SELECT p.id AS product_id, coalesce(c.ids, CAST([] AS BIGINT[])) AS category_ids,
       coalesce(i.ids, CAST([] AS BIGINT[])) AS image_ids
FROM shop_products p LEFT JOIN c ON c.product_id = p.id LEFT JOIN i ON i.product_id = p.id
