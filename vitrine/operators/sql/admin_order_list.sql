-- All orders, newest first, with user name, e-mail and item count.
WITH items AS (SELECT order_id, count(*) AS n FROM shop_order_items GROUP BY order_id)
SELECT o.id AS order_id, u.name AS user_name, u.email AS user_email, coalesce(items.n, 0) AS items_count,
       o.status, o.total, o.created_at,
       row_number() OVER (ORDER BY o.created_at DESC NULLS LAST, o.id) AS position
FROM shop_orders o LEFT JOIN shop_users u ON u.id = o.user_id LEFT JOIN items ON items.order_id = o.id
