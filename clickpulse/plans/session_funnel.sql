-- Sessions per window and device, and those with a user who paid in the window.
WITH clicks AS (
  SELECT * FROM click_log
  WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
    AND page_url IS NOT NULL AND event_ts IS NOT NULL AND device_type IS NOT NULL
), payments AS (
  SELECT * FROM payment_log
  WHERE txn_id IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL
    AND server_id IS NOT NULL AND txn_ts IS NOT NULL
), visits AS (
  SELECT event_ts - ((event_ts % 300000) + 300000) % 300000 AS window_start, * FROM clicks
), sessions AS (
  SELECT window_start, session_id, max(device_type) AS device_type,
         bool_or((window_start, user_id) IN (
           SELECT (txn_ts - ((txn_ts % 300000) + 300000) % 300000, user_id) FROM payments)) AS paid
  FROM visits GROUP BY 1, 2
)
SELECT window_start, device_type, count(*) AS sessions, count(*) FILTER (paid) AS paying_sessions
FROM sessions GROUP BY 1, 2
