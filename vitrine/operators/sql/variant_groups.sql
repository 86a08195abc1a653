-- Active variants grouped by product and exact option name, ordered by value.
SELECT product_id, name AS option_name,
       list(id ORDER BY value COLLATE "binary", id) AS variant_ids,
       (list(id ORDER BY value COLLATE "binary", id))[1] AS default_variant_id
FROM shop_product_variants WHERE active
GROUP BY product_id, name
