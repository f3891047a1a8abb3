-- Per source and window: rows, and rows that arrived after the window closed.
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
), timed AS (
  SELECT 'click_log' AS source, event_ts - ((event_ts % 300000) + 300000) % 300000 AS window_start, epoch_ms(arrived_at) AS arrived_ms, 5000 AS delay FROM clicks
  UNION ALL
  SELECT 'payment_log', txn_ts - ((txn_ts % 300000) + 300000) % 300000, epoch_ms(arrived_at), 5000 FROM payments
  UNION ALL
  SELECT 'server_readings', reading_ts - ((reading_ts % 300000) + 300000) % 300000, epoch_ms(arrived_at), 10000 FROM readings
)
SELECT source, window_start, count(*) AS rows_in_window,
       count(*) FILTER (WHERE arrived_ms >= window_start + 300000 + delay) AS late_rows
FROM timed GROUP BY 1, 2
