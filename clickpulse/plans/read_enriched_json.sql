-- Every non-null enriched message typed by the serving schema; non-objects flagged.
WITH parsed AS (
  SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS j
  FROM enriched_messages WHERE msg_value IS NOT NULL
), typed AS (
  SELECT topic_partition, topic_offset, msg_value, coalesce(json_type(j) = 'OBJECT', false) AS obj, j
  FROM parsed
)
SELECT topic_partition, topic_offset,
  CASE WHEN obj AND json_type(j, '$.window_start') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j ->> '$.window_start' AS BIGINT) END AS window_start,
  CASE WHEN obj AND json_type(j, '$.window_end') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j ->> '$.window_end' AS BIGINT) END AS window_end,
  CASE WHEN obj AND json_type(j, '$.user_id') = 'VARCHAR' THEN j ->> '$.user_id' END AS user_id,
  CASE WHEN obj AND json_type(j, '$.device_type') = 'VARCHAR' THEN j ->> '$.device_type' END AS device_type,
  CASE WHEN obj AND json_type(j, '$.click_count') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j ->> '$.click_count' AS BIGINT) END AS click_count,
  CASE WHEN obj AND json_type(j, '$.total_spend') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN TRY_CAST(j ->> '$.total_spend' AS DOUBLE) END AS total_spend,
  CASE WHEN obj AND json_type(j, '$.avg_latency_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN TRY_CAST(j ->> '$.avg_latency_ms' AS DOUBLE) END AS avg_latency_ms,
  CASE WHEN NOT obj THEN msg_value END AS corrupt_record
FROM typed
