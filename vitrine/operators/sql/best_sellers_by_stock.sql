-- In-stock active products with the least stock left, first 8.
SELECT row_number() OVER (ORDER BY stock, created_at DESC NULLS LAST, id) AS position, id AS product_id, name, stock,
       CASE WHEN compare_price IS NOT NULL AND compare_price <> 0 AND compare_price > price
            THEN CAST(round((compare_price - price) * 100 / compare_price, 0) AS INTEGER) END AS discount_percent
FROM shop_products WHERE active AND stock > 0
ORDER BY stock, created_at DESC NULLS LAST, id LIMIT 8
