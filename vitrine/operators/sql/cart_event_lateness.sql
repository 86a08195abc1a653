-- Events more than three days older than the newest event of all earlier files.
WITH files AS (
    SELECT arrived_at, max(ts) AS newest FROM cart_event_files GROUP BY arrived_at
), earlier AS (
    SELECT arrived_at, max(newest) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_ts
    FROM files
)
SELECT event_id, session_id, ts, arrived_at, newest_ts
FROM cart_event_files JOIN earlier USING (arrived_at)
WHERE ts < newest_ts - INTERVAL 3 DAY
