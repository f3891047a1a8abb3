-- Every server reading with the first missing payload field.
SELECT topic_partition, topic_offset,
  CASE
    WHEN metric_id IS NULL THEN 'missing:metric_id'
    WHEN server_id IS NULL THEN 'missing:server_id'
    WHEN cpu_utilization IS NULL THEN 'missing:cpu_utilization'
    WHEN latency_ms IS NULL THEN 'missing:latency_ms'
    WHEN reading_ts IS NULL THEN 'missing:reading_ts'
  END AS reject_reason
FROM server_readings
