-- Valid cart events, one row per event id.
SELECT DISTINCT ON (event_id) event_id, session_id, ts, action, product_id, variant_id, quantity,
       ship_name, ship_price, ship_days, cep
FROM cart_events
WHERE action IN ('add', 'update', 'remove', 'clear', 'select_shipping', 'quote_shipping', 'logout', 'login', 'view')
  AND NOT (action IN ('add', 'update', 'remove') AND product_id IS NULL)
