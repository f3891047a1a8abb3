-- Per window and server with failed probes: counts and mean latency with and without them.
WITH readings AS (
  SELECT * FROM server_readings
  WHERE metric_id IS NOT NULL AND server_id IS NOT NULL AND cpu_utilization IS NOT NULL
    AND latency_ms IS NOT NULL AND reading_ts IS NOT NULL
)
SELECT reading_ts - ((reading_ts % 300000) + 300000) % 300000 AS window_start, server_id,
       count(*) AS readings,
       count(*) FILTER (WHERE latency_ms = -1.0) AS failed_probes,
       avg(latency_ms) AS avg_latency,
       avg(latency_ms) FILTER (WHERE latency_ms <> -1.0) AS avg_latency_ok
FROM readings
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE latency_ms = -1.0) > 0
