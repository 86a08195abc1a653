-- Orders, units and revenue of each product in each UTC month, from paid orders.
SELECT strftime(o.created_at, '%Y-%m') AS month, i.product_id, count(DISTINCT i.order_id) AS orders,
       CAST(sum(i.quantity) AS bigint) AS units, CAST(sum(i.price * i.quantity) AS decimal(20, 2)) AS revenue
FROM shop_order_items i JOIN shop_orders o ON o.id = i.order_id
WHERE o.payment_status = 'paid'
GROUP BY ALL
