-- Unbroken runs of readings of 800 ms or more per server, and the payments made during each.
WITH readings AS (
  SELECT *, latency_ms >= 800 AS slow FROM server_readings
  WHERE metric_id IS NOT NULL AND server_id IS NOT NULL AND cpu_utilization IS NOT NULL
    AND latency_ms IS NOT NULL AND reading_ts IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (NOT slow) OVER in_order AS run, lead(reading_ts) OVER in_order AS next_ts
  FROM readings
  WINDOW in_order AS (PARTITION BY server_id ORDER BY reading_ts, topic_partition, topic_offset)
), runs AS (
  SELECT server_id, run, count(*) AS readings, max(latency_ms) AS peak_ms, min(reading_ts) AS started_ms,
         arg_min(topic_partition, (reading_ts, topic_partition, topic_offset)) AS topic_partition,
         arg_min(topic_offset, (reading_ts, topic_partition, topic_offset)) AS topic_offset,
         arg_max({'at': next_ts}, (reading_ts, topic_partition, topic_offset)).at AS ended_ms
  FROM numbered WHERE slow GROUP BY 1, 2
), payments AS (
  SELECT * FROM payment_log
  WHERE txn_id IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL
    AND server_id IS NOT NULL AND txn_ts IS NOT NULL
)
SELECT r.topic_partition, r.topic_offset, r.server_id, r.started_ms, r.ended_ms, r.readings, r.peak_ms,
       count(p.txn_id) AS payments, count(DISTINCT p.user_id) AS buyers, coalesce(sum(p.amount), 0.0) AS spend
FROM runs r LEFT JOIN payments p
  ON p.server_id = r.server_id AND p.txn_ts >= r.started_ms AND (r.ended_ms IS NULL OR p.txn_ts < r.ended_ms)
GROUP BY ALL
