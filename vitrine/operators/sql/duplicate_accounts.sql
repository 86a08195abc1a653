-- Accounts whose e-mails coincide once normalized; the lowest id keeps.
WITH n AS (
  SELECT id AS user_id, email,
         CASE WHEN position('@' IN lower(email)) = 0 THEN lower(email)
              WHEN regexp_extract(lower(email), '@([^@]*)$', 1) IN ('gmail.com', 'googlemail.com')
              THEN replace(split_part(regexp_extract(lower(email), '^(.*)@[^@]*$', 1), '+', 1), '.', '') || '@gmail.com'
              ELSE lower(email) END AS normalized_email
  FROM shop_users),
  g AS (SELECT normalized_email, count(*) AS group_size, min(user_id) AS keeper_id FROM n GROUP BY 1 HAVING count(*) >= 2)
SELECT n.user_id, n.email, n.normalized_email, g.group_size, n.user_id = g.keeper_id AS keeper
FROM n JOIN g USING (normalized_email)
