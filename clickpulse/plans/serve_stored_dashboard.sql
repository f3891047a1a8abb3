-- All dashboard panels over the last day before the newest message's arrival.
WITH parsed AS (
  SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS j
  FROM enriched_messages
), serving AS (
  SELECT
    CASE WHEN json_type(j, '$.window_start') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(j ->> '$.window_start' AS BIGINT) END AS window_start,
    CASE WHEN json_type(j, '$.window_end') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(j ->> '$.window_end' AS BIGINT) END AS window_end,
    CASE WHEN json_type(j, '$.user_id') = 'VARCHAR' THEN j ->> '$.user_id' END AS user_id,
    CASE WHEN json_type(j, '$.device_type') = 'VARCHAR' THEN j ->> '$.device_type' END AS device_type,
    CASE WHEN json_type(j, '$.click_count') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(j ->> '$.click_count' AS BIGINT) END AS click_count,
    CASE WHEN json_type(j, '$.total_spend') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(j ->> '$.total_spend' AS DOUBLE) END AS total_spend,
    CASE WHEN json_type(j, '$.avg_latency_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(j ->> '$.avg_latency_ms' AS DOUBLE) END AS avg_latency_ms,
    arrived_at, topic_partition, topic_offset
  FROM parsed
  WHERE json_type(j) = 'OBJECT'
), kept AS (
  SELECT * FROM serving
  WHERE window_start >= (SELECT epoch_us(max(arrived_at)) // 1000 - 86400000 FROM enriched_messages)
), newest AS (
  SELECT *, row_number() OVER (ORDER BY window_start DESC, user_id ASC NULLS LAST, avg_latency_ms ASC NULLS LAST) AS place
  FROM kept
)
SELECT 'clicks_by_device' AS panel, NULL::INT AS position, window_start, device_type, sum(click_count)::DOUBLE AS value
FROM kept GROUP BY window_start, device_type
UNION ALL SELECT 'revenue_by_device', NULL, NULL, device_type, sum(total_spend) FROM kept GROUP BY device_type
UNION ALL SELECT 'active_users', NULL, NULL, NULL, count(DISTINCT user_id) FROM kept
UNION ALL SELECT 'average_latency', NULL, NULL, NULL, avg(avg_latency_ms) FROM kept
UNION ALL SELECT 'total_spend', NULL, NULL, NULL, sum(total_spend) FROM kept
UNION ALL SELECT 'latest_latency', place, window_start, NULL, avg_latency_ms FROM newest WHERE place <= 10
