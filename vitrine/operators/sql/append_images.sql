-- Accepted uploads appended after each product's images; a product without a primary promotes one.
WITH up AS (
  SELECT seq, product_id, file_mime, file_size, coalesce(submission_id, -seq - 4611686018427387904) AS g
  FROM product_requests WHERE op = 'upload_image'),
 checked AS (
  SELECT *, coalesce(starts_with(file_mime, 'image/'), false) AND coalesce(file_size <= 5242880, false) AS ok FROM up),
 groups AS (SELECT g, count(*) AS n, count(*) FILTER (WHERE NOT ok) AS bad FROM checked GROUP BY g),
 accepted AS (
  SELECT c.seq, c.product_id FROM checked c JOIN groups USING (g)
  WHERE bad = 0 AND n <= 10 AND c.product_id IN (SELECT id FROM shop_products)),
 top AS (SELECT product_id, max(sort_order) AS mx FROM shop_product_images GROUP BY product_id),
 new_rows AS (
  SELECT a.product_id, 'upload:' || a.seq AS ref,
         CAST(coalesce(t.mx + 1, 0) + row_number() OVER (PARTITION BY a.product_id ORDER BY a.seq) - 1 AS INTEGER) AS sort_order,
         p.name AS alt_text, false AS is_primary, 1 AS is_new, a.seq AS tie
  FROM accepted a JOIN shop_products p ON p.id = a.product_id LEFT JOIN top t ON t.product_id = a.product_id),
 old_rows AS (
  SELECT product_id, 'image:' || id AS ref, sort_order, alt_text, is_primary, 0 AS is_new, id AS tie
  FROM shop_product_images WHERE product_id IN (SELECT product_id FROM accepted)),
 allrows AS (SELECT * FROM old_rows UNION ALL SELECT * FROM new_rows),
 promote AS (
  SELECT product_id, arg_min(ref, (sort_order IS NOT NULL, sort_order, is_new, tie)) AS ref
  FROM allrows GROUP BY product_id HAVING NOT bool_or(coalesce(is_primary, false)))
SELECT a.product_id, a.ref, a.sort_order, a.alt_text,
       CASE WHEN a.ref IN (SELECT ref FROM promote) THEN true ELSE a.is_primary END AS is_primary
FROM allrows a
