-- Up to four other active products sharing a category: featured, newest, id.
WITH act AS (SELECT id, featured, created_at, compare_price, price FROM shop_products WHERE active),
     links AS (SELECT DISTINCT product_id, category_id FROM shop_product_categories),
     pairs AS (
  SELECT DISTINCT a.product_id, b.product_id AS related_id
  FROM links a JOIN links b ON a.category_id = b.category_id AND a.product_id <> b.product_id
  WHERE a.product_id IN (SELECT id FROM act) AND b.product_id IN (SELECT id FROM act)),
     ranked AS (
  SELECT pairs.product_id, pairs.related_id,
         row_number() OVER (PARTITION BY pairs.product_id
                            ORDER BY q.featured DESC NULLS LAST, q.created_at DESC NULLS LAST, q.id) AS rank,
         CASE WHEN q.compare_price IS NOT NULL AND q.compare_price <> 0 AND q.compare_price > q.price
              THEN CAST(round((q.compare_price - q.price) * 100 / q.compare_price, 0) AS INTEGER) END AS discount_percent
  FROM pairs JOIN act q ON q.id = pairs.related_id)
SELECT product_id, rank, related_id, discount_percent FROM ranked WHERE rank <= 4
