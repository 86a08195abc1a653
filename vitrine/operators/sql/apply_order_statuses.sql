-- Each order takes the status of its highest-seq change.
WITH latest AS (SELECT order_id, arg_max_null(status, seq) AS status FROM status_changes GROUP BY order_id)
SELECT o.id AS order_id, CASE WHEN l.order_id IS NOT NULL THEN l.status ELSE o.status END AS status,
       l.order_id IS NOT NULL AS changed
FROM shop_orders o LEFT JOIN latest l ON l.order_id = o.id
