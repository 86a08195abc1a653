-- Session numbers: a logout or a gap over 24 hours starts a new session.
WITH ev AS (SELECT DISTINCT ON (event_id) event_id, session_id, ts, action FROM cart_events),
     lagged AS (
  SELECT *, lag(ts) OVER w AS prev_ts, lag(action) OVER w AS prev_action
  FROM ev WINDOW w AS (PARTITION BY session_id ORDER BY ts, event_id))
SELECT event_id, session_id, ts,
       1 + sum(CASE WHEN prev_ts IS NOT NULL AND (prev_action = 'logout' OR ts - prev_ts > INTERVAL 24 HOURS)
                    THEN 1 ELSE 0 END) OVER (PARTITION BY session_id ORDER BY ts, event_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
FROM lagged
