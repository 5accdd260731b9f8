-- Posts mentioning #COVID19 as a whole term, any case.
WITH posts AS (
  SELECT post_id, any_value(user_id) AS user_id, any_value(user_handle) AS user_handle, any_value(ts) AS ts,
         any_value(location) AS location, any_value(lang) AS lang, any_value(lon) AS lon, any_value(lat) AS lat,
         any_value(text) AS text
  FROM feed_posts GROUP BY post_id
)
SELECT post_id, location, ts, lang, text FROM posts WHERE regexp_matches(lower(text), '(^|[^\p{L}\p{N}_])#covid19($|[^\p{L}\p{N}_])')
