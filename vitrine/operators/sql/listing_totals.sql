-- Paging figures of the unfiltered listing for page 1 of 12 rows.
WITH t AS (SELECT count(DISTINCT id) AS total FROM shop_products WHERE active),
     p AS (SELECT total, CAST(ceil(total / 12.0) AS BIGINT) AS pages FROM t)
SELECT total, pages, 1 < pages AS has_next, false AS has_prev,
       CASE WHEN 1 < pages THEN 2 END AS next_page, CAST(NULL AS INTEGER) AS prev_page
FROM p
