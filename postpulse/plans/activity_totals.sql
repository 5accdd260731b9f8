-- Posts, deliveries, authors and hashtags overall, per location, per day and per location and day.
WITH posts AS (
  SELECT post_id, any_value(user_id) AS user_id, any_value(ts) AS ts, any_value(location) AS location,
         any_value(text) AS text, count(*) AS deliveries
  FROM feed_posts GROUP BY post_id
), tags AS (
  SELECT post_id, list_filter(string_split(line, ' '), lambda t: contains(t, '#')) AS t
  FROM (SELECT post_id, unnest(regexp_split_to_array(text, '[\r\n]+')) AS line FROM posts WHERE text IS NOT NULL)
), per_post AS (
  SELECT location, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, user_id, deliveries, coalesce(n, 0) AS n
  FROM posts LEFT JOIN (SELECT post_id, sum(len(t)) AS n FROM tags GROUP BY post_id) USING (post_id)
)
SELECT CASE grouping(location, day) WHEN 0 THEN 'location_day' WHEN 1 THEN 'location' WHEN 2 THEN 'day' ELSE 'all' END AS level,
       location, day, count(*) AS posts, CAST(sum(deliveries) AS BIGINT) AS deliveries, count(DISTINCT user_id) AS authors,
       CAST(sum(n) AS BIGINT) AS hashtags
FROM per_post GROUP BY GROUPING SETS ((), (location), (day), (location, day))
