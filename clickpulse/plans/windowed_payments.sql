-- Payments per 5-minute window and user: greatest server and summed amount.
WITH payments AS (
  SELECT * FROM payment_log
  WHERE txn_id IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL
    AND server_id IS NOT NULL AND txn_ts IS NOT NULL
)
SELECT txn_ts - ((txn_ts % 300000) + 300000) % 300000 AS window_start,
       txn_ts - ((txn_ts % 300000) + 300000) % 300000 + 300000 AS window_end,
       user_id, max(server_id) AS server_id, sum(amount) AS total_spend
FROM payments GROUP BY 1, 2, 3
