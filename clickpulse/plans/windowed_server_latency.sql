-- Mean latency per 5-minute window and server.
WITH readings AS (
  SELECT * FROM server_readings
  WHERE metric_id IS NOT NULL AND server_id IS NOT NULL AND cpu_utilization IS NOT NULL
    AND latency_ms IS NOT NULL AND reading_ts IS NOT NULL
)
SELECT reading_ts - ((reading_ts % 300000) + 300000) % 300000 AS window_start,
       reading_ts - ((reading_ts % 300000) + 300000) % 300000 + 300000 AS window_end,
       server_id, avg(latency_ms) AS avg_latency
FROM readings GROUP BY 1, 2, 3
