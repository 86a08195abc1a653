-- The four active products that most orders have along with each active one.
WITH b AS (SELECT DISTINCT order_id, product_id FROM shop_order_items
           WHERE product_id IN (SELECT id FROM shop_products WHERE active)),
 pairs AS (SELECT x.product_id, y.product_id AS other_id, count(*) AS orders
           FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL),
 ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, other_id) AS rank FROM pairs)
SELECT product_id, rank::INTEGER AS rank, other_id, orders FROM ranked WHERE rank <= 4
