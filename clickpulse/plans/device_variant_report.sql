-- Per raw device string: clicks, distinct users, and whether it is a variant of a known device.
WITH clicks AS (
  SELECT * FROM click_log
  WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
    AND page_url IS NOT NULL AND event_ts IS NOT NULL AND device_type IS NOT NULL
)
SELECT device_type, lower(trim(device_type)) AS normalized, count(*) AS clicks,
       count(DISTINCT user_id) AS users,
       lower(trim(device_type)) IN ('mobile', 'desktop', 'tablet')
         AND lower(trim(device_type)) <> device_type AS variant
FROM clicks
GROUP BY 1
