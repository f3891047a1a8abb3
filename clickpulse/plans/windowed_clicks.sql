-- Clicks per 5-minute window and user: count and greatest device.
WITH clicks AS (
  SELECT * FROM click_log
  WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
    AND page_url IS NOT NULL AND event_ts IS NOT NULL AND device_type IS NOT NULL
)
SELECT event_ts - ((event_ts % 300000) + 300000) % 300000 AS window_start,
       event_ts - ((event_ts % 300000) + 300000) % 300000 + 300000 AS window_end,
       user_id, max(device_type) AS device_type, count(*) AS click_count
FROM clicks GROUP BY 1, 2, 3
