-- Active variants of existing products, by option name and value.
SELECT p.slug AS product_slug,
       row_number() OVER (PARTITION BY v.product_id ORDER BY v.name COLLATE "binary", v.value COLLATE "binary", v.id) AS position,
       v.id AS variant_id, v.name, v.value, v.price_adjustment, v.stock
FROM shop_product_variants v JOIN shop_products p ON p.id = v.product_id
WHERE v.active
