-- The ten hashtags per location and day that grew most over the day before.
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
), daily AS (
  SELECT location, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, tag, count(*) AS tag_count FROM occ GROUP BY location, CAST(ts AT TIME ZONE 'UTC' AS DATE), tag
), first_day AS (
  SELECT location, min(CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS first_day FROM posts GROUP BY location
), grown AS (
  SELECT d.location, d.day, d.tag, d.tag_count, coalesce(p.tag_count, 0) AS prev_count
  FROM daily d JOIN first_day f USING (location)
  LEFT JOIN daily p ON p.location = d.location AND p.tag = d.tag AND p.day = d.day - INTERVAL 1 DAY
  WHERE d.day > f.first_day AND d.tag_count > coalesce(p.tag_count, 0)
)
SELECT * FROM (
  SELECT location, day, CAST(row_number() OVER (PARTITION BY location, day ORDER BY tag_count - prev_count DESC, tag) AS INTEGER) AS rank,
         tag, tag_count, prev_count FROM grown
) WHERE rank <= 10
