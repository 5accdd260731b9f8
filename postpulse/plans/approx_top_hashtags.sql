-- Each location's 50 most used hashtags (exact counts).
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
), counts AS (
  SELECT location, tag, CAST(count(*) AS DOUBLE) AS tag_count_est FROM occ GROUP BY location, tag
)
SELECT * FROM (
  SELECT location, CAST(row_number() OVER (PARTITION BY location ORDER BY tag_count_est DESC, tag) AS INTEGER) AS rank,
         tag, tag_count_est FROM counts
) WHERE rank <= 50
