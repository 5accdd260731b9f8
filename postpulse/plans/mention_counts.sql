-- The ten most mentioned handles per location and UTC day, with the posts that mention them.
WITH posts AS (
  SELECT post_id, any_value(location) AS location, any_value(ts) AS ts, any_value(text) AS text FROM feed_posts GROUP BY post_id
), occ AS (
  SELECT post_id, location, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
         lower(unnest(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1))) AS handle
  FROM posts WHERE text IS NOT NULL
), counts AS (
  SELECT location, day, handle, count(*) AS mentions, count(DISTINCT post_id) AS posts FROM occ GROUP BY location, day, handle
)
SELECT * FROM (
  SELECT location, day, CAST(row_number() OVER (PARTITION BY location, day ORDER BY mentions DESC, handle) AS INTEGER) AS rank,
         handle, mentions, posts FROM counts
) WHERE rank <= 10
