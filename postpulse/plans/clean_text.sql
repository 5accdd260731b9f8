-- Posts reduced to ASCII letters, digits and single spaces.
WITH posts AS (
  SELECT post_id, any_value(user_id) AS user_id, any_value(user_handle) AS user_handle, any_value(ts) AS ts,
         any_value(location) AS location, any_value(lang) AS lang, any_value(lon) AS lon, any_value(lat) AS lat,
         any_value(text) AS text
  FROM feed_posts GROUP BY post_id
)
SELECT post_id, trim(regexp_replace(regexp_replace(regexp_replace(text, '[0-9A-Za-z][\p{L}\p{N}_]*://[^\t-\r\x1c-\x1f\x85\p{Z}]+', '', 'g'), '[^0-9A-Za-z \t]', '', 'g'), '[ \t]+', ' ', 'g')) AS clean FROM posts WHERE text IS NOT NULL
