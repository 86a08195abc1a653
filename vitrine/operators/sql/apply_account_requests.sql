-- Users after the whole account log: accepted registrations added, valid profile edits applied.
WITH reg AS (
  SELECT seq, name, email, phone,
         coalesce(length(name) BETWEEN 2 AND 50, false) AS name_ok,
         coalesce(regexp_full_match(email, '[A-Za-z0-9_%+\-]+(\.[A-Za-z0-9_%+\-]+)*@([A-Za-z0-9\-]+\.)+[A-Za-z]{2,}'), false) AS email_ok,
         phone IS NULL OR phone = ''
           OR coalesce(regexp_full_match(phone, '\([0-9]{2}\)[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][0-9]{4,5}-[0-9]{4}'), false) AS phone_ok
  FROM account_requests WHERE op = 'register'),
 normed AS (
  SELECT *, CASE WHEN email_ok THEN
              CASE WHEN regexp_extract(lower(email), '@([^@]*)$', 1) IN ('gmail.com', 'googlemail.com')
                   THEN replace(split_part(regexp_extract(lower(email), '^(.*)@[^@]*$', 1), '+', 1), '.', '') || '@gmail.com'
                   ELSE lower(email) END END AS norm
  FROM reg),
 existing AS (
  SELECT DISTINCT CASE WHEN position('@' IN lower(email)) = 0 THEN lower(email)
                       WHEN regexp_extract(lower(email), '@([^@]*)$', 1) IN ('gmail.com', 'googlemail.com')
                       THEN replace(split_part(regexp_extract(lower(email), '^(.*)@[^@]*$', 1), '+', 1), '.', '') || '@gmail.com'
                       ELSE lower(email) END AS norm
  FROM shop_users),
 flagged AS (SELECT n.*, n.norm IN (SELECT norm FROM existing WHERE norm IS NOT NULL) AS taken_before FROM normed n),
 winners AS (SELECT norm, min(seq) AS w FROM flagged
             WHERE name_ok AND email_ok AND phone_ok AND NOT taken_before GROUP BY norm),
 checked AS (
  SELECT f.*, list_sort(list_filter([
           CASE WHEN NOT name_ok THEN 'name' END, CASE WHEN NOT email_ok THEN 'email' END,
           CASE WHEN NOT phone_ok THEN 'phone' END,
           CASE WHEN email_ok AND (taken_before OR coalesce(w.w < f.seq, false)) THEN 'email_taken' END],
           lambda e: e IS NOT NULL)) AS errors
  FROM flagged f LEFT JOIN winners w ON w.norm = f.norm),
 registered AS (
  SELECT seq, len(errors) = 0 AS accepted, errors,
       regexp_replace(name, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS name,
       norm AS email, CASE WHEN phone = '' THEN NULL ELSE phone END AS phone
FROM checked),
 req AS (
  SELECT * FROM account_requests
  WHERE op = 'profile' AND user_id IN (SELECT id FROM shop_users)
    AND length(name) BETWEEN 2 AND 50
    AND (phone IS NULL OR phone = '' OR regexp_full_match(phone, '\([0-9]{2}\)[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][0-9]{4,5}-[0-9]{4}'))),
 latest AS (SELECT user_id, arg_max(seq, seq) AS seq FROM req GROUP BY user_id),
 chosen AS (SELECT r.user_id,
                   regexp_replace(r.name, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}]+$', '', 'g') AS name,
                   CASE WHEN r.phone = '' THEN NULL ELSE r.phone END AS phone
            FROM req r JOIN latest l ON l.user_id = r.user_id AND l.seq = r.seq),
 updated AS (
  SELECT u.id, CASE WHEN c.user_id IS NOT NULL THEN c.name ELSE u.name END AS name,
       CASE WHEN c.user_id IS NOT NULL THEN c.phone ELSE u.phone END AS phone, c.user_id IS NOT NULL AS changed
FROM shop_users u LEFT JOIN chosen c ON c.user_id = u.id)
SELECT u.email, up.name, up.phone, u.is_admin, false AS is_new
FROM shop_users u JOIN updated up ON up.id = u.id
UNION ALL
SELECT email, name, phone, false, true FROM registered WHERE accepted
