-- Upload checks per submission and stored base names.
WITH up AS (
  SELECT seq, submission_id, file_mime, file_size,
         coalesce(submission_id, -seq - 4611686018427387904) AS g,
         regexp_extract(coalesce(file_path, ''), '([^/]*)$', 1) AS fname
  FROM product_requests WHERE op = 'upload_image'),
 named AS (
  SELECT *, CASE WHEN strpos(reverse(fname), '.') > 0 AND length(fname) - strpos(reverse(fname), '.') + 1 > 1
                 THEN substring(fname, 1, length(fname) - strpos(reverse(fname), '.')) ELSE fname END AS base,
         CASE WHEN NOT coalesce(starts_with(file_mime, 'image/'), false) THEN 'not_image'
              WHEN NOT coalesce(file_size <= 5242880, false) THEN 'too_large' END AS fail
  FROM up),
 groups AS (SELECT g, count(*) AS n, count(fail) AS bad FROM named GROUP BY g)
SELECT seq, submission_id, bad = 0 AND n <= 10 AS accepted,
       CASE WHEN bad = 0 AND n <= 10 THEN NULL WHEN fail IS NOT NULL THEN fail
            WHEN n > 10 THEN 'too_many_files' ELSE 'submission_rejected' END AS reason,
       regexp_replace(base, '[^A-Za-z0-9]', '-', 'g') AS base_name
FROM named JOIN groups USING (g)
