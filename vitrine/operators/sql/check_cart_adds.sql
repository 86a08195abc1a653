-- Every distinct add event checked against the catalog.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM cart_events WHERE action = 'add'),
     c AS (
  SELECT ev.event_id, ev.session_id, ev.product_id, ev.variant_id, coalesce(ev.quantity, 1) AS q,
         p.id IS NOT NULL AND coalesce(p.active, false) AS product_ok,
         (ev.variant_id IS NULL OR ev.variant_id = 0)
           OR (v.id IS NOT NULL AND coalesce(v.active, false) AND v.product_id = ev.product_id) AS variant_ok,
         CASE WHEN ev.variant_id IS NOT NULL AND ev.variant_id <> 0 THEN coalesce(v.stock, 0)
              ELSE coalesce(p.stock, 0) END AS s
  FROM ev LEFT JOIN shop_products p ON p.id = ev.product_id
          LEFT JOIN shop_product_variants v ON v.id = ev.variant_id AND ev.variant_id <> 0)
SELECT event_id, session_id, product_id, variant_id, q AS quantity,
       CASE WHEN product_ok AND variant_ok THEN s END AS stock,
       product_ok AND variant_ok AND s >= q AS available,
       CASE WHEN NOT product_ok THEN 'product_unavailable' WHEN NOT variant_ok THEN 'variant_unavailable'
            WHEN s < q THEN 'insufficient_stock' END AS reason
FROM c
