-- The 1000 newest English #COVID19 posts since 7 February.
WITH posts AS (
  SELECT post_id, any_value(user_id) AS user_id, any_value(user_handle) AS user_handle, any_value(ts) AS ts,
         any_value(location) AS location, any_value(lang) AS lang, any_value(lon) AS lon, any_value(lat) AS lat,
         any_value(text) AS text
  FROM feed_posts GROUP BY post_id
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY ts DESC, post_id DESC) AS INTEGER) AS rank, post_id, location, ts, lang, text
  FROM posts WHERE lang = 'en' AND ts >= TIMESTAMPTZ '2026-02-07 00:00:00+00' AND regexp_matches(lower(text), '(^|[^\p{L}\p{N}_])#covid19($|[^\p{L}\p{N}_])')
) WHERE rank <= 1000
