-- Stored hashtag snapshots after writing all locations before 15 February, then two locations in full.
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
), early AS (
  SELECT location, tag, count(*) AS tag_count FROM occ WHERE ts < TIMESTAMPTZ '2026-02-15 00:00:00+00'
    AND location NOT IN ('Newyork', 'LA24') GROUP BY location, tag
), full_counts AS (
  SELECT location, tag, count(*) AS tag_count FROM occ WHERE location IN ('Newyork', 'LA24') GROUP BY location, tag
), counts AS (SELECT * FROM early UNION ALL SELECT * FROM full_counts)
SELECT * FROM (
  SELECT location, CAST(row_number() OVER (PARTITION BY location ORDER BY tag_count DESC, tag) AS INTEGER) AS rank,
         tag, tag_count FROM counts
) WHERE rank <= 50
