-- Clicks and users of each campaign, and the payments whose user clicked it last before.
WITH clicks AS (
  SELECT *, regexp_extract(page_url, '^[^#?]*\?(?:[^#&]*&)*?utm_campaign=([^#&]*)', 1) AS campaign FROM click_log
  WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
    AND page_url IS NOT NULL AND event_ts IS NOT NULL AND device_type IS NOT NULL
), payments AS (
  SELECT * FROM payment_log
  WHERE txn_id IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL
    AND server_id IS NOT NULL AND txn_ts IS NOT NULL
), followed AS (
  SELECT p.topic_partition, p.topic_offset, any_value(p.amount) AS amount,
         arg_max(c.campaign, (c.event_ts, c.topic_partition, c.topic_offset)) AS campaign
  FROM payments p JOIN clicks c ON c.user_id = p.user_id AND c.event_ts <= p.txn_ts
  WHERE c.campaign <> ''
  GROUP BY 1, 2
), earned AS (
  SELECT campaign, count(*) AS payments, sum(amount) AS revenue FROM followed GROUP BY 1
)
SELECT campaign, count(*) AS clicks, count(DISTINCT user_id) AS users,
       coalesce(any_value(e.payments), 0) AS payments, coalesce(any_value(e.revenue), 0.0) AS revenue
FROM clicks LEFT JOIN earned e USING (campaign)
WHERE campaign <> ''
GROUP BY 1
