-- Posts, late posts, worst delay and redelivered posts per location and UTC day.
WITH posts AS (
  SELECT post_id, any_value(user_id) AS user_id, any_value(user_handle) AS user_handle, any_value(ts) AS ts,
         any_value(location) AS location, any_value(lang) AS lang, any_value(lon) AS lon, any_value(lat) AS lat,
         any_value(text) AS text, min(received_at) AS received_at, count(*) AS deliveries
  FROM feed_posts GROUP BY post_id
)
SELECT location, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS posts,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 600000000) AS late_posts,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_s,
       count(*) FILTER (WHERE deliveries > 1) AS redelivered_posts
FROM posts GROUP BY location, CAST(ts AT TIME ZONE 'UTC' AS DATE)
