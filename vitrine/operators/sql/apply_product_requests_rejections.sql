-- Refused requests of the product log, with the first reason that applies.
WITH up AS (
  SELECT seq, submission_id, coalesce(submission_id, -seq - 4611686018427387904) AS g,
         CASE WHEN NOT coalesce(starts_with(file_mime, 'image/'), false) THEN 'not_image'
              WHEN NOT coalesce(file_size <= 5242880, false) THEN 'too_large' END AS fail
  FROM product_requests WHERE op = 'upload_image'),
 files AS (
  SELECT seq, submission_id, CASE WHEN fail IS NOT NULL THEN fail WHEN count(*) OVER w > 10 THEN 'too_many_files'
                                  WHEN count(fail) OVER w > 0 THEN 'submission_rejected' END AS file_reason
  FROM up WINDOW w AS (PARTITION BY g)),
 forms AS (
  SELECT *, CASE WHEN op = 'create' THEN 'request:' || seq ELSE 'product:' || product_id END AS ref,
    CASE WHEN seq IN (SELECT submission_id FROM files WHERE file_reason IS NOT NULL AND submission_id IS NOT NULL) THEN 'bad_upload'
         WHEN op = 'update' AND (product_id IS NULL OR product_id NOT IN (SELECT id FROM shop_products)) THEN 'unknown_product'
         WHEN coalesce(name, '') = '' THEN 'missing_name' WHEN coalesce(slug, '') = '' THEN 'missing_slug' END AS early,
    CASE WHEN op = 'create' AND EXISTS (SELECT 1 FROM unnest(category_ids) AS u(c) WHERE c IS NOT NULL AND c NOT IN (SELECT id FROM shop_categories)) THEN 'unknown_category'
         WHEN TRY_CAST(round(TRY_CAST(NULLIF(regexp_extract(coalesce(price, ''), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) IS NULL THEN 'bad_price' END AS late
  FROM product_requests WHERE op IN ('create', 'update')),
 stored AS (SELECT f.*, EXISTS (SELECT 1 FROM shop_products p WHERE p.slug = f.slug AND 'product:' || p.id <> f.ref) AS taken FROM forms f),
 owners AS (SELECT slug, arg_min(ref, seq) AS owner, min(seq) AS since FROM stored WHERE early IS NULL AND late IS NULL AND NOT taken GROUP BY slug),
 judged AS (SELECT seq, op, coalesce(early, CASE WHEN taken OR since < seq AND owner <> ref THEN 'duplicate_slug' END, late) AS reason
            FROM stored LEFT JOIN owners USING (slug)),
 others AS (
  SELECT r.seq, r.op, CASE
    WHEN r.op = 'upload_image' THEN coalesce(file_reason, CASE WHEN j.reason IS NOT NULL THEN 'form_refused'
      WHEN r.product_id IS NULL AND coalesce(j.op = 'create', false) THEN NULL WHEN p.id IS NULL THEN 'unknown_product' END)
    WHEN r.op = 'deactivate' THEN CASE WHEN p.id IS NULL THEN 'unknown_product' END
    WHEN r.op IN ('set_alt', 'delete_image', 'set_primary') THEN CASE WHEN i.id IS NULL THEN 'unknown_image' END
    ELSE 'unknown_op' END AS reason
  FROM product_requests r LEFT JOIN files f ON f.seq = r.seq LEFT JOIN judged j ON j.seq = r.submission_id
  LEFT JOIN shop_products p ON p.id = r.product_id LEFT JOIN shop_product_images i ON i.id = r.image_id
  WHERE r.op NOT IN ('create', 'update'))
SELECT * FROM judged WHERE reason IS NOT NULL UNION ALL SELECT * FROM others WHERE reason IS NOT NULL
