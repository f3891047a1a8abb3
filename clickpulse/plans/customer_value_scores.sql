-- Buyers scored by the fifth of all buyers that they fall in.
WITH users AS (
  SELECT user_id, max(txn_ts) AS last_txn_ts, count(*) AS payments, round(sum(amount), 2) AS spend FROM payment_log
  WHERE txn_id IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL
    AND server_id IS NOT NULL AND txn_ts IS NOT NULL
  GROUP BY 1
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_txn_ts) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INT) AS monetary_score
FROM users
