-- Hours from an order to its first change to 'shipped' and to 'delivered', by month of the order.
WITH moments AS (SELECT order_id, arg_min(changed_at, seq) FILTER (status = 'shipped') AS shipped,
                        arg_min(changed_at, seq) FILTER (status = 'delivered') AS delivered
                 FROM status_changes GROUP BY 1),
 times AS (SELECT strftime(timezone('UTC', created_at), '%Y-%m') AS month,
                  (epoch_us(shipped) - epoch_us(created_at)) / 3.6e9 AS ship, (epoch_us(delivered) - epoch_us(created_at)) / 3.6e9 AS delivery
           FROM shop_orders o LEFT JOIN moments m ON o.id = m.order_id WHERE created_at IS NOT NULL)
SELECT month, count(*) AS orders, count(ship) AS shipped, count(delivery) AS delivered,
       quantile_cont(ship, 0.5) AS ship_hours_median, quantile_cont(ship, 0.9) AS ship_hours_p90,
       quantile_cont(delivery, 0.5) AS delivery_hours_median, quantile_cont(delivery, 0.9) AS delivery_hours_p90
FROM times GROUP BY month
