-- Newest 10 orders with the customer's name.
SELECT row_number() OVER (ORDER BY o.created_at DESC NULLS LAST, o.id) AS position, o.id AS order_id,
       u.name AS user_name, o.status, o.total, o.created_at
FROM shop_orders o LEFT JOIN shop_users u ON u.id = o.user_id
ORDER BY o.created_at DESC NULLS LAST, o.id LIMIT 10
