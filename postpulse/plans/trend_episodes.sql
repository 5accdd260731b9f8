-- Runs of consecutive days on which a hashtag was among its location's ten most used.
WITH posts AS (
  SELECT post_id, any_value(user_id) AS user_id, any_value(ts) AS ts, any_value(location) AS location,
         any_value(text) AS text, count(*) AS deliveries
  FROM feed_posts GROUP BY post_id
), tags AS (
  SELECT post_id, list_filter(string_split(line, ' '), lambda t: contains(t, '#')) AS t
  FROM (SELECT post_id, unnest(regexp_split_to_array(text, '[\r\n]+')) AS line FROM posts WHERE text IS NOT NULL)
), occ AS (
  SELECT location, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, user_id, unnest(t) AS tag FROM tags JOIN posts USING (post_id)
), daily AS (
  SELECT location, day, tag, count(*) AS tag_count FROM occ GROUP BY ALL
), trending AS (
  SELECT * FROM daily QUALIFY row_number() OVER (PARTITION BY location, day ORDER BY tag_count DESC, tag) <= 10
), starts AS (
  SELECT t.*, NOT EXISTS (SELECT 1 FROM trending p WHERE p.location = t.location AND p.tag = t.tag AND p.day = t.day - 1) AS is_start
  FROM trending t
), runs AS (
  SELECT *, sum(CASE WHEN is_start THEN 1 ELSE 0 END) OVER (PARTITION BY location, tag ORDER BY day) AS run FROM starts
)
SELECT location, tag, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days,
       CAST(sum(tag_count) AS BIGINT) AS tag_count, (list(day ORDER BY tag_count DESC, day))[1] AS peak_day, max(tag_count) AS peak_count
FROM runs GROUP BY location, tag, run
