-- Outcome of every distinct cart event in the replay.
-- The cart is a list of lines per session, changed one event at a time by a recursive CTE.
WITH RECURSIVE d AS (SELECT DISTINCT ON (event_id) * FROM cart_events),
 lagged AS (
  SELECT *, lag(ts) OVER w AS prev_ts, lag(action) OVER w AS prev_action
  FROM d WINDOW w AS (PARTITION BY session_id ORDER BY ts, event_id)),
 sess AS (
  SELECT *, 1 + sum(CASE WHEN prev_ts IS NOT NULL AND (prev_action = 'logout' OR ts - prev_ts > INTERVAL 24 HOURS)
                         THEN 1 ELSE 0 END)
                OVER (PARTITION BY session_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS session_no
  FROM lagged),
 e AS (
  SELECT s.event_id, s.session_id, s.session_no, s.ts, s.action, s.product_id, s.quantity,
         s.ship_name, s.ship_price, s.ship_days,
         CASE WHEN s.variant_id IS NULL OR s.variant_id = 0 THEN NULL ELSE s.variant_id END AS vk,
         CAST(coalesce(s.quantity, 1) AS BIGINT) AS q,
         CASE WHEN p.id IS NULL OR NOT coalesce(p.active, false) THEN 'product_unavailable'
              WHEN s.variant_id IS NOT NULL AND s.variant_id <> 0
                   AND (v.id IS NULL OR NOT coalesce(v.active, false) OR v.product_id <> s.product_id) THEN 'variant_unavailable'
              WHEN (CASE WHEN s.variant_id IS NOT NULL AND s.variant_id <> 0 THEN coalesce(v.stock, 0) ELSE coalesce(p.stock, 0) END)
                   < coalesce(s.quantity, 1) THEN 'insufficient_stock' END AS check_reason,
         CAST(CASE WHEN s.variant_id IS NOT NULL AND s.variant_id <> 0 THEN coalesce(v.stock, 0) ELSE coalesce(p.stock, 0) END AS BIGINT) AS stock,
         row_number() OVER (PARTITION BY s.session_id, s.session_no ORDER BY s.ts, s.event_id) AS rn
  FROM sess s LEFT JOIN shop_products p ON p.id = s.product_id
              LEFT JOIN shop_product_variants v ON v.id = s.variant_id AND s.variant_id <> 0),
 rec AS (
  SELECT session_id, session_no, CAST(0 AS BIGINT) AS rn, CAST(NULL AS BIGINT) AS event_id,
         CAST(NULL AS BOOLEAN) AS applied, CAST(NULL AS VARCHAR) AS reason,
         CAST([] AS STRUCT(pid BIGINT, vk BIGINT, qty BIGINT, added_at TIMESTAMPTZ)[]) AS lines
  FROM (SELECT DISTINCT session_id, session_no FROM e)
  UNION ALL
  SELECT session_id, session_no, rn, event_id,
         CASE action
           WHEN 'add' THEN check_reason IS NULL AND NOT (has AND cur_qty + q > stock)
           WHEN 'update' THEN quantity IS NOT NULL AND has
           WHEN 'remove' THEN has
           WHEN 'clear' THEN true WHEN 'select_shipping' THEN true WHEN 'logout' THEN true END,
         CASE action
           WHEN 'add' THEN CASE WHEN check_reason IS NOT NULL THEN check_reason
                                WHEN has AND cur_qty + q > stock THEN 'exceeds_stock' END
           WHEN 'update' THEN CASE WHEN quantity IS NULL THEN 'missing_quantity' WHEN NOT has THEN 'no_line' END
           WHEN 'remove' THEN CASE WHEN NOT has THEN 'no_line' END END,
         CASE
           WHEN action = 'add' AND check_reason IS NULL AND NOT has
             THEN list_append(lines, {'pid': product_id, 'vk': vk, 'qty': q, 'added_at': ts})
           WHEN action = 'add' AND check_reason IS NULL AND has AND cur_qty + q <= stock
             THEN list_transform(lines, lambda x: CASE WHEN x.pid = product_id AND x.vk IS NOT DISTINCT FROM vk
                                                  THEN {'pid': x.pid, 'vk': x.vk, 'qty': x.qty + q, 'added_at': x.added_at}
                                                  ELSE x END)
           WHEN action = 'update' AND quantity IS NOT NULL AND has AND quantity <= 0
             THEN list_filter(lines, lambda x: NOT (x.pid = product_id AND x.vk IS NOT DISTINCT FROM vk))
           WHEN action = 'update' AND quantity IS NOT NULL AND has
             THEN list_transform(lines, lambda x: CASE WHEN x.pid = product_id AND x.vk IS NOT DISTINCT FROM vk
                                                  THEN {'pid': x.pid, 'vk': x.vk, 'qty': CAST(quantity AS BIGINT), 'added_at': x.added_at}
                                                  ELSE x END)
           WHEN action = 'remove' AND has
             THEN list_filter(lines, lambda x: NOT (x.pid = product_id AND x.vk IS NOT DISTINCT FROM vk))
           WHEN action = 'clear' THEN CAST([] AS STRUCT(pid BIGINT, vk BIGINT, qty BIGINT, added_at TIMESTAMPTZ)[])
           ELSE lines END
  FROM (
    SELECT e.*, r.lines,
           len(list_filter(r.lines, lambda x: x.pid = e.product_id AND x.vk IS NOT DISTINCT FROM e.vk)) > 0 AS has,
           list_filter(r.lines, lambda x: x.pid = e.product_id AND x.vk IS NOT DISTINCT FROM e.vk)[1].qty AS cur_qty
    FROM rec r JOIN e ON e.session_id = r.session_id AND e.session_no = r.session_no AND e.rn = r.rn + 1)),
 final AS (
  SELECT r.session_id, r.session_no, r.lines FROM rec r
  JOIN (SELECT session_id, session_no, max(rn) AS m FROM e GROUP BY session_id, session_no) mx
    ON mx.session_id = r.session_id AND mx.session_no = r.session_no AND mx.m = r.rn),
 lines AS (
  SELECT session_id, session_no, CAST(pos AS INTEGER) AS position, l.pid AS product_id, l.vk AS variant_id,
         CAST(l.qty AS INTEGER) AS quantity, l.added_at
  FROM (SELECT session_id, session_no, unnest(lines) AS l, generate_subscripts(lines, 1) AS pos FROM final)),
 priced AS (
  SELECT ln.session_id, ln.session_no, ln.position, ln.product_id, ln.variant_id, ln.quantity,
         CAST(p.price + coalesce(v.price_adjustment, 0) AS DECIMAL(11,2)) AS unit_price,
         CAST((p.price + coalesce(v.price_adjustment, 0)) * ln.quantity AS DECIMAL(22,2)) AS line_total,
         CASE WHEN p.image IS NOT NULL AND p.image <> '' THEN p.image ELSE '/images/products/placeholder.jpg' END AS image
  FROM lines ln JOIN shop_products p ON p.id = ln.product_id
  LEFT JOIN shop_product_variants v ON v.id = ln.variant_id),
 ship AS (
  SELECT session_id, session_no, arg_max({'price': ship_price}, (ts, event_id)) AS c
  FROM e WHERE action = 'select_shipping' GROUP BY session_id, session_no),
 sessions AS (SELECT DISTINCT session_id, session_no FROM e)
SELECT e.event_id, e.session_id, e.session_no, e.action, r.applied, r.reason
FROM e JOIN rec r ON r.session_id = e.session_id AND r.session_no = e.session_no AND r.rn = e.rn
