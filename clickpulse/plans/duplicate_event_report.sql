-- Ids delivered more than once per source table.
WITH ids AS (
  SELECT 'click_log' AS source, event_id AS event_key, arrived_at FROM click_log
  UNION ALL
  SELECT 'payment_log', txn_id, arrived_at FROM payment_log
  UNION ALL
  SELECT 'server_readings', metric_id, arrived_at FROM server_readings
)
SELECT source, event_key, count(*) AS copies, min(arrived_at) AS first_offset_at,
       max(arrived_at) AS last_offset_at
FROM ids WHERE event_key IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
