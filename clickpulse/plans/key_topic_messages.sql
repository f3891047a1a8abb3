-- Message key of every landed row that has one; empty keys become null.
SELECT 'web.clicks' AS topic, topic_partition, topic_offset,
       CASE WHEN length(user_id) > 0 THEN encode(user_id) END AS msg_key
FROM click_log WHERE user_id IS NOT NULL
UNION ALL
SELECT 'shop.payments', topic_partition, topic_offset,
       CASE WHEN length(user_id) > 0 THEN encode(user_id) END
FROM payment_log WHERE user_id IS NOT NULL
UNION ALL
SELECT 'ops.server-metrics', topic_partition, topic_offset,
       CASE WHEN length(server_id) > 0 THEN encode(server_id) END
FROM server_readings WHERE server_id IS NOT NULL
