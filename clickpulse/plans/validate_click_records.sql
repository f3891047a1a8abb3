-- Every click row with the first missing payload field.
SELECT topic_partition, topic_offset,
  CASE
    WHEN event_id IS NULL THEN 'missing:event_id'
    WHEN user_id IS NULL THEN 'missing:user_id'
    WHEN session_id IS NULL THEN 'missing:session_id'
    WHEN page_url IS NULL THEN 'missing:page_url'
    WHEN event_ts IS NULL THEN 'missing:event_ts'
    WHEN device_type IS NULL THEN 'missing:device_type'
  END AS reject_reason
FROM click_log
