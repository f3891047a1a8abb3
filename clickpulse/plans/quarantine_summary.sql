-- Rejected rows per source table and reason.
WITH tagged AS (
  SELECT 'click_log' AS source, CASE
    WHEN event_id IS NULL THEN 'missing:event_id'
    WHEN user_id IS NULL THEN 'missing:user_id'
    WHEN session_id IS NULL THEN 'missing:session_id'
    WHEN page_url IS NULL THEN 'missing:page_url'
    WHEN event_ts IS NULL THEN 'missing:event_ts'
    WHEN device_type IS NULL THEN 'missing:device_type'
  END AS reason FROM click_log
  UNION ALL
  SELECT 'payment_log', CASE
    WHEN txn_id IS NULL THEN 'missing:txn_id'
    WHEN user_id IS NULL THEN 'missing:user_id'
    WHEN amount IS NULL THEN 'missing:amount'
    WHEN server_id IS NULL THEN 'missing:server_id'
    WHEN txn_ts IS NULL THEN 'missing:txn_ts'
  END FROM payment_log
  UNION ALL
  SELECT 'server_readings', CASE
    WHEN metric_id IS NULL THEN 'missing:metric_id'
    WHEN server_id IS NULL THEN 'missing:server_id'
    WHEN cpu_utilization IS NULL THEN 'missing:cpu_utilization'
    WHEN latency_ms IS NULL THEN 'missing:latency_ms'
    WHEN reading_ts IS NULL THEN 'missing:reading_ts'
  END FROM server_readings
)
SELECT source, reason, count(*) AS rejected FROM tagged WHERE reason IS NOT NULL GROUP BY 1, 2
