-- Orders with the ordering user's contact fields; guests kept.
SELECT o.id AS order_id, o.user_id, o.order_number, o.status, o.total, o.created_at,
       u.name AS user_name, u.email AS user_email, u.phone AS user_phone
FROM shop_orders o LEFT JOIN shop_users u ON u.id = o.user_id
