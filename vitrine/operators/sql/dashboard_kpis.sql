-- Active products, non-admin users, all orders and paid revenue.
SELECT (SELECT count(*) FROM shop_products WHERE active) AS active_products,
       (SELECT count(*) FROM shop_users WHERE is_admin = false) AS customers,
       (SELECT count(*) FROM shop_orders) AS orders,
       (SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(20,2)) FROM shop_orders WHERE payment_status = 'paid') AS revenue
