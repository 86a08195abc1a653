-- Newest featured in-stock active products, first 12.
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS position, id AS product_id, name, price,
       CASE WHEN compare_price IS NOT NULL AND compare_price <> 0 AND compare_price > price
            THEN CAST(round((compare_price - price) * 100 / compare_price, 0) AS INTEGER) END AS discount_percent
FROM shop_products WHERE active AND featured AND stock > 0
ORDER BY created_at DESC NULLS LAST, id LIMIT 12
