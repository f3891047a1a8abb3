-- Payments and spend per server and window, by the server's mean latency in that window.
WITH payments AS (
  SELECT server_id, txn_ts - ((txn_ts % 300000) + 300000) % 300000 AS window_start, amount FROM payment_log
  WHERE txn_id IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL
    AND server_id IS NOT NULL AND txn_ts IS NOT NULL
), latency AS (
  SELECT server_id, reading_ts - ((reading_ts % 300000) + 300000) % 300000 AS window_start, avg(latency_ms) AS mean FROM server_readings
  WHERE metric_id IS NOT NULL AND server_id IS NOT NULL AND cpu_utilization IS NOT NULL
    AND latency_ms IS NOT NULL AND reading_ts IS NOT NULL
  GROUP BY 1, 2
  HAVING server_id IN (SELECT server_id FROM payments)
), spend AS (
  SELECT server_id, window_start, count(*) AS payments, sum(amount) AS spend FROM payments GROUP BY 1, 2
)
SELECT CAST(floor(mean / 100) * 100 AS BIGINT) AS latency_from, count(*) AS server_windows,
       coalesce(sum(payments), 0) AS payments, coalesce(sum(spend), 0.0) AS spend,
       coalesce(sum(spend), 0.0) / count(*) AS spend_per_window
FROM latency LEFT JOIN spend USING (server_id, window_start)
GROUP BY 1
