-- Each payment with its user's last click and its server's last reading before it.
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
), last_click AS (
  SELECT p.topic_partition, p.topic_offset,
         arg_max(c, (c.event_ts, c.topic_partition, c.topic_offset)) AS found
  FROM payments p JOIN clicks c ON c.user_id = p.user_id AND c.event_ts <= p.txn_ts
  GROUP BY 1, 2
), last_reading AS (
  SELECT p.topic_partition, p.topic_offset,
         arg_max(r, (r.reading_ts, r.topic_partition, r.topic_offset)) AS found
  FROM payments p JOIN readings r ON r.server_id = p.server_id AND r.reading_ts <= p.txn_ts
  GROUP BY 1, 2
)
SELECT p.topic_partition, p.topic_offset, p.user_id, p.server_id, p.amount, p.txn_ts,
       c.found.session_id AS session_id, c.found.page_url AS page_url, p.txn_ts - c.found.event_ts AS click_age_ms,
       r.found.latency_ms AS latency_ms, p.txn_ts - r.found.reading_ts AS reading_age_ms
FROM payments p
LEFT JOIN last_click c USING (topic_partition, topic_offset)
LEFT JOIN last_reading r USING (topic_partition, topic_offset)
