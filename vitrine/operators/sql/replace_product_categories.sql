-- Latest update form per existing product replaces its category set.
WITH latest AS (
  SELECT product_id, arg_max_null(category_ids, seq) AS ids FROM product_requests
  WHERE op = 'update' AND product_id IN (SELECT id FROM shop_products) GROUP BY product_id),
 new_links AS (
  SELECT l.product_id, u.category_id FROM latest l, unnest(l.ids) AS u(category_id)
  WHERE u.category_id IN (SELECT id FROM shop_categories))
SELECT DISTINCT product_id, category_id FROM (
  SELECT product_id, category_id FROM shop_product_categories WHERE product_id NOT IN (SELECT product_id FROM latest)
  UNION ALL SELECT product_id, category_id FROM new_links)
