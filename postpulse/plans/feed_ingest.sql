-- One clean row per post, bad rows left out.
WITH good AS (
  SELECT * FROM feed_posts
  WHERE text IS NOT NULL
    AND regexp_replace(text, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') <> ''
    AND (lon IS NULL) = (lat IS NULL)
    AND coalesce(lon BETWEEN -180 AND 180, true) AND coalesce(lat BETWEEN -90 AND 90, true)
)
SELECT post_id, any_value(user_id) AS user_id, any_value(user_handle) AS user_handle, any_value(ts) AS ts,
       min(received_at) AS received_at, any_value(location) AS location, any_value(lang) AS lang,
       any_value(lon) AS lon, any_value(lat) AS lat, any_value(text) AS text,
       CAST(any_value(ts) AT TIME ZONE 'UTC' AS DATE) AS day
FROM good GROUP BY post_id
