-- Every payment row with the first missing payload field.
SELECT topic_partition, topic_offset,
  CASE
    WHEN txn_id IS NULL THEN 'missing:txn_id'
    WHEN user_id IS NULL THEN 'missing:user_id'
    WHEN amount IS NULL THEN 'missing:amount'
    WHEN server_id IS NULL THEN 'missing:server_id'
    WHEN txn_ts IS NULL THEN 'missing:txn_ts'
  END AS reject_reason
FROM payment_log
