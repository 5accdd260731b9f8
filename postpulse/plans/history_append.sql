-- Each location's top 50 running hashtag totals at the end of every UTC day from 1 February.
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
), days AS (
  SELECT unnest(generate_series(DATE '2026-02-01', (SELECT max(CAST(ts AT TIME ZONE 'UTC' AS DATE)) FROM posts), INTERVAL 1 DAY))::DATE AS d
), totals AS (
  SELECT days.d, o.location, o.tag, count(*) AS count
  FROM days JOIN occ o ON CAST(o.ts AT TIME ZONE 'UTC' AS DATE) <= days.d
  GROUP BY days.d, o.location, o.tag
)
SELECT time, location, tag, count FROM (
  SELECT CAST(d + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS time, location, tag, count,
         row_number() OVER (PARTITION BY d, location ORDER BY count DESC, tag) AS rank
  FROM totals
) WHERE rank <= 50
