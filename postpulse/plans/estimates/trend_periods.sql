-- The 50 most used hashtags per location and day, week and month, with the exact number of their users.
WITH posts AS (
  SELECT post_id, any_value(user_id) AS user_id, any_value(ts) AS ts, any_value(location) AS location,
         any_value(text) AS text, count(*) AS deliveries
  FROM feed_posts GROUP BY post_id
), tags AS (
  SELECT post_id, list_filter(string_split(line, ' '), lambda t: contains(t, '#')) AS t
  FROM (SELECT post_id, unnest(regexp_split_to_array(text, '[\r\n]+')) AS line FROM posts WHERE text IS NOT NULL)
), occ AS (
  SELECT location, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, user_id, unnest(t) AS tag FROM tags JOIN posts USING (post_id)
), periods AS (
  SELECT location, tag, user_id, 'day' AS period, day AS period_start FROM occ
  UNION ALL SELECT location, tag, user_id, 'week', CAST(date_trunc('week', day) AS DATE) FROM occ
  UNION ALL SELECT location, tag, user_id, 'month', CAST(date_trunc('month', day) AS DATE) FROM occ
), counts AS (
  SELECT location, period, period_start, tag, count(*) AS tag_count, CAST(count(DISTINCT user_id) AS DOUBLE) AS users_est
  FROM periods GROUP BY ALL
)
SELECT * FROM (
  SELECT location, period, period_start,
         CAST(row_number() OVER (PARTITION BY location, period, period_start ORDER BY tag_count DESC, tag) AS INTEGER) AS rank,
         tag, tag_count, users_est
  FROM counts
) WHERE rank <= 50
