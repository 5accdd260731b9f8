-- Posts inside the New York box.
WITH posts AS (
  SELECT post_id, any_value(user_id) AS user_id, any_value(user_handle) AS user_handle, any_value(ts) AS ts,
         any_value(location) AS location, any_value(lang) AS lang, any_value(lon) AS lon, any_value(lat) AS lat,
         any_value(text) AS text
  FROM feed_posts GROUP BY post_id
)
SELECT post_id, location, ts, lang, text, lon, lat FROM posts
WHERE lon BETWEEN -74.1687 AND -73.8062 AND lat BETWEEN 40.5722 AND 40.9467
