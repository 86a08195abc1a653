-- Cart events that the ingest does not accept, once each, with the reason.
SELECT * FROM (
  SELECT DISTINCT *, CASE
    WHEN action NOT IN ('add', 'update', 'remove', 'clear', 'select_shipping', 'quote_shipping', 'logout', 'login', 'view') THEN 'unknown_action'
    WHEN action IN ('add', 'update', 'remove') AND product_id IS NULL THEN 'missing_product' END AS reason
  FROM cart_events)
WHERE reason IS NOT NULL
