-- Every existing category of every product; the lowest id is the breadcrumb.
SELECT pc.product_id, pc.category_id, c.name, c.slug,
       pc.category_id = min(pc.category_id) OVER (PARTITION BY pc.product_id) AS is_breadcrumb
FROM shop_product_categories pc JOIN shop_categories c ON c.id = pc.category_id
