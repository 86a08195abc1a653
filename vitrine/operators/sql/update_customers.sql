-- Latest valid profile edit per existing user overwrites name and phone.
WITH req AS (
  SELECT * FROM account_requests
  WHERE op = 'profile' AND user_id IN (SELECT id FROM shop_users)
    AND length(name) BETWEEN 2 AND 50
    AND (phone IS NULL OR phone = '' OR regexp_full_match(phone, '\([0-9]{2}\)[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][0-9]{4,5}-[0-9]{4}'))),
 latest AS (SELECT user_id, arg_max(seq, seq) AS seq FROM req GROUP BY user_id),
 chosen AS (SELECT r.user_id,
                   regexp_replace(r.name, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}]+$', '', 'g') AS name,
                   CASE WHEN r.phone = '' THEN NULL ELSE r.phone END AS phone
            FROM req r JOIN latest l ON l.user_id = r.user_id AND l.seq = r.seq)
SELECT u.id, CASE WHEN c.user_id IS NOT NULL THEN c.name ELSE u.name END AS name,
       CASE WHEN c.user_id IS NOT NULL THEN c.phone ELSE u.phone END AS phone, c.user_id IS NOT NULL AS changed
FROM shop_users u LEFT JOIN chosen c ON c.user_id = u.id
