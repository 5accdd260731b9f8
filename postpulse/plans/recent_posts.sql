-- The ten newest English posts inside the sample box.
WITH posts AS (
  SELECT post_id, any_value(user_id) AS user_id, any_value(user_handle) AS user_handle, any_value(ts) AS ts,
         any_value(location) AS location, any_value(lang) AS lang, any_value(lon) AS lon, any_value(lat) AS lat,
         any_value(text) AS text
  FROM feed_posts GROUP BY post_id
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY ts DESC, post_id DESC) AS INTEGER) AS rank, post_id, ts, user_handle, text
  FROM posts WHERE lang = 'en' AND lon BETWEEN -74 AND -73 AND lat BETWEEN 40 AND 41
) WHERE rank <= 10
