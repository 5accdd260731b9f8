-- Hashtags found in posts carrying #COVID19, with their share of those posts.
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
), topical AS (
  SELECT DISTINCT post_id FROM occ WHERE tag = '#COVID19'
), others AS (
  SELECT DISTINCT o.post_id, o.tag FROM occ o JOIN topical USING (post_id) WHERE o.tag <> '#COVID19'
)
SELECT tag, count(*) AS posts, count(*) / (SELECT count(*) FROM topical) AS share FROM others GROUP BY tag
