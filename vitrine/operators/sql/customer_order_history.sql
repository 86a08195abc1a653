-- Each registered customer's orders with item counts, newest first.
WITH items AS (SELECT order_id, count(*) AS n FROM shop_order_items GROUP BY order_id)
SELECT o.user_id, o.id AS order_id, coalesce(items.n, 0) AS items_count, o.status, o.total, o.created_at,
       row_number() OVER (PARTITION BY o.user_id ORDER BY o.created_at DESC NULLS LAST, o.id) AS position
FROM shop_orders o JOIN shop_users u ON u.id = o.user_id LEFT JOIN items ON items.order_id = o.id
