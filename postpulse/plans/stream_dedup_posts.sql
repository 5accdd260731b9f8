-- One row per post with its earliest delivery.
WITH posts AS (
  SELECT post_id, any_value(user_id) AS user_id, any_value(user_handle) AS user_handle, any_value(ts) AS ts,
         any_value(location) AS location, any_value(lang) AS lang, any_value(lon) AS lon, any_value(lat) AS lat,
         any_value(text) AS text, min(received_at) AS received_at, count(*) AS deliveries
  FROM feed_posts GROUP BY post_id
)
SELECT post_id, user_id, user_handle, ts, received_at, location, lang, lon, lat, text FROM posts
