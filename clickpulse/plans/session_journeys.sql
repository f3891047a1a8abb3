-- Each session's clicks, pages and the payments whose user clicked last in it.
WITH clicks AS (
  SELECT * FROM click_log
  WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
    AND page_url IS NOT NULL AND event_ts IS NOT NULL AND device_type IS NOT NULL
), payments AS (
  SELECT * FROM payment_log
  WHERE txn_id IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL
    AND server_id IS NOT NULL AND txn_ts IS NOT NULL
), last_click AS (
  SELECT p.topic_partition, p.topic_offset,
         arg_max(c, (c.event_ts, c.topic_partition, c.topic_offset)) AS found
  FROM payments p JOIN clicks c ON c.user_id = p.user_id AND c.event_ts <= p.txn_ts
  GROUP BY 1, 2
), paid AS (
  SELECT c.found.session_id AS session_id, count(*) AS payments, sum(p.amount) AS spend
  FROM payments p JOIN last_click c USING (topic_partition, topic_offset) GROUP BY 1
), journeys AS (
  SELECT session_id, min(event_ts) AS started_ms, max(event_ts) AS ended_ms, count(*) AS clicks,
         count(DISTINCT page_url) AS pages,
         arg_min(page_url, (event_ts, topic_partition, topic_offset)) AS entry_page,
         arg_max(page_url, (event_ts, topic_partition, topic_offset)) AS exit_page
  FROM clicks GROUP BY 1
)
SELECT j.*, coalesce(payments, 0) AS payments, coalesce(spend, 0.0) AS spend
FROM journeys j LEFT JOIN paid USING (session_id)
