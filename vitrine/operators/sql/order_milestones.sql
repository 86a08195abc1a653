-- Milestones implied by each order's exact status.
SELECT id AS order_id, 'created' AS milestone, created_at AS at FROM shop_orders
UNION ALL SELECT id, 'processing', NULL FROM shop_orders WHERE status IS DISTINCT FROM 'pending'
UNION ALL SELECT id, 'shipped', NULL FROM shop_orders WHERE status IN ('shipped', 'delivered')
UNION ALL SELECT id, 'delivered', NULL FROM shop_orders WHERE status = 'delivered'
UNION ALL SELECT id, 'cancelled', NULL FROM shop_orders WHERE status = 'cancelled'
