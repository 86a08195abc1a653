-- One account for each normalized e-mail, with the orders of all that had it.
WITH n AS (
  SELECT *, CASE WHEN position('@' IN lower(email)) = 0 THEN lower(email)
                 WHEN regexp_extract(lower(email), '@([^@]*)$', 1) IN ('gmail.com', 'googlemail.com')
                 THEN replace(split_part(regexp_extract(lower(email), '^(.*)@[^@]*$', 1), '+', 1), '.', '') || '@gmail.com'
                 ELSE lower(email) END AS address
  FROM shop_users),
 g AS (SELECT address, min(id) AS user_id, arg_min(phone, id) FILTER (phone <> '') AS phone, list(id ORDER BY id) AS ids FROM n GROUP BY 1),
 o AS (SELECT g.user_id, count(*) AS orders FROM shop_orders s JOIN n ON n.id = s.user_id JOIN g USING (address) GROUP BY 1)
SELECT g.user_id, g.address AS email, n.name, n.is_admin, g.phone, list_filter(g.ids, lambda x: x <> g.user_id) AS merged_ids, coalesce(o.orders, 0) AS orders
FROM g JOIN n ON n.id = g.user_id LEFT JOIN o ON o.user_id = g.user_id
