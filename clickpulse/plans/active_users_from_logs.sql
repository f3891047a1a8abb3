-- Distinct clicking users over all windows.
WITH clicks AS (
  SELECT * FROM click_log
  WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
    AND page_url IS NOT NULL AND event_ts IS NOT NULL AND device_type IS NOT NULL
), payments AS (
  SELECT * FROM payment_log
  WHERE txn_id IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL
    AND server_id IS NOT NULL AND txn_ts IS NOT NULL
), readings AS (
  SELECT * FROM server_readings
  WHERE metric_id IS NOT NULL AND server_id IS NOT NULL AND cpu_utilization IS NOT NULL
    AND latency_ms IS NOT NULL AND reading_ts IS NOT NULL
), activity AS (
  SELECT event_ts - ((event_ts % 300000) + 300000) % 300000 AS window_start, user_id,
         max(device_type) AS device_type, count(*) AS click_count
  FROM clicks GROUP BY 1, 2
), spend AS (
  SELECT txn_ts - ((txn_ts % 300000) + 300000) % 300000 AS window_start, user_id,
         max(server_id) AS server_id, sum(amount) AS total_spend
  FROM payments GROUP BY 1, 2
), latency AS (
  SELECT reading_ts - ((reading_ts % 300000) + 300000) % 300000 AS window_start, server_id, avg(latency_ms) AS avg_latency
  FROM readings GROUP BY 1, 2
), enriched AS (
  SELECT a.window_start, a.window_start + 300000 AS window_end, a.user_id, a.device_type,
         a.click_count, coalesce(s.total_spend, 0.0) AS total_spend,
         coalesce(l.avg_latency, 0.0) AS avg_latency_ms
  FROM activity a
  LEFT JOIN spend s ON s.window_start = a.window_start AND s.user_id = a.user_id
  LEFT JOIN latency l ON l.window_start = a.window_start AND l.server_id = s.server_id
)
SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS active_users
FROM (SELECT event_ts - ((event_ts % 300000) + 300000) % 300000 AS window_start, user_id FROM clicks)
WHERE window_start IS NOT NULL
