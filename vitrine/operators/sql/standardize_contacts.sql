-- Phone and CEP masks applied to raw contact values, with validity.
WITH ph AS (
  SELECT seq, phone AS raw, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM account_requests WHERE phone IS NOT NULL),
 phm AS (
  SELECT seq, raw, CASE WHEN length(d) = 10 THEN '(' || d[1:2] || ') ' || d[3:6] || '-' || d[7:10]
                        WHEN length(d) >= 11 THEN '(' || d[1:2] || ') ' || d[3:7] || '-' || d[8:11]
                        ELSE d END AS s FROM ph),
 ce AS (
  SELECT DISTINCT ON (event_id) event_id, cep AS raw, regexp_replace(cep, '[^0-9]', '', 'g') AS d
  FROM cart_events WHERE cep IS NOT NULL)
SELECT 'account_requests' AS source, seq AS source_key, 'phone' AS kind, raw, s AS standardized,
       s = '' OR regexp_full_match(s, '\([0-9]{2}\)\s[0-9]{4,5}-[0-9]{4}') AS valid
FROM phm
UNION ALL
SELECT 'cart_events', event_id, 'cep', raw, CASE WHEN length(d) >= 5 THEN d[1:5] || '-' || d[6:8] ELSE d END,
       length(d) = 8
FROM ce
