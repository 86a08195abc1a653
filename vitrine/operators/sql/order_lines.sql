-- Every item with the product's current slug and price * quantity.
SELECT i.id AS item_id, i.order_id, i.product_id, p.slug AS product_slug, i.quantity, i.price,
       i.price * i.quantity AS line_total
FROM shop_order_items i LEFT JOIN shop_products p ON p.id = i.product_id
