-- Hourly hashtag counts of posts first delivered within two hours of their window's end.
WITH posts AS (
  SELECT post_id, any_value(user_id) AS user_id, any_value(user_handle) AS user_handle, any_value(ts) AS ts,
         any_value(location) AS location, any_value(lang) AS lang, any_value(lon) AS lon, any_value(lat) AS lat,
         any_value(text) AS text, min(received_at) AS received_at, count(*) AS deliveries
  FROM feed_posts GROUP BY post_id
), tags AS (
  SELECT post_id, location, ts, user_id, list_filter(string_split(line, ' '), lambda t: contains(t, '#')) AS t
  FROM (SELECT post_id, location, ts, user_id, unnest(regexp_split_to_array(text, '[\r\n]+')) AS line
        FROM posts WHERE text IS NOT NULL)
), occ AS (
  SELECT post_id, location, ts, user_id, unnest(t) AS tag FROM tags
)
SELECT location, time_bucket(INTERVAL 1 HOUR, ts) AS window_start, time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end,
       tag, count(*) AS tag_count
FROM occ JOIN posts p USING (post_id, location, ts, user_id)
WHERE p.received_at <= time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 3 HOUR
GROUP BY location, time_bucket(INTERVAL 1 HOUR, ts), tag
