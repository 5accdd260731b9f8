-- The Topcontent chart rows.
WITH posts AS (
  SELECT post_id, any_value(user_id) AS user_id, any_value(user_handle) AS user_handle, any_value(ts) AS ts,
         any_value(location) AS location, any_value(lang) AS lang, any_value(lon) AS lon, any_value(lat) AS lat,
         any_value(text) AS text
  FROM feed_posts GROUP BY post_id
), stop AS (
  SELECT list(DISTINCT term) AS terms FROM stop_terms WHERE list_name = 'counting'
), selected AS (
  SELECT * FROM (
    SELECT row_number() OVER (ORDER BY ts DESC, post_id DESC) AS rank, text FROM posts
    WHERE lang = 'en' AND ts >= TIMESTAMPTZ '2026-02-07 00:00:00+00' AND regexp_matches(lower(text), '(^|[^\p{L}\p{N}_])#covid19($|[^\p{L}\p{N}_])')
  ) WHERE rank <= 1000
), worded AS (
  SELECT rank, list_filter(string_split(lower(trim(regexp_replace(regexp_replace(regexp_replace(text, '[0-9A-Za-z][\p{L}\p{N}_]*://[^\t-\r\x1c-\x1f\x85\p{Z}]+', '', 'g'), '[^0-9A-Za-z \t]', '', 'g'), '[ \t]+', ' ', 'g'))), ' '), lambda w: w <> '' AND NOT list_contains(stop.terms, w)) AS words
  FROM selected, stop
), numbered AS (
  SELECT words, coalesce(sum(len(words)) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM worded
), occ AS (
  SELECT unnest(words) AS word, before + generate_subscripts(words, 1) AS seq FROM numbered
), tally AS (
  SELECT word AS content, count(*) AS content_count, min(seq) AS first_seen FROM occ GROUP BY word
), top AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY content_count DESC, first_seen) AS INTEGER) AS rank, content, content_count
    FROM tally) WHERE rank <= 30
)
SELECT 'Newyork' AS location, 'Tophashtag''s top content in Newyork' AS graph_title, rank, content AS name,
       CAST(content_count AS DOUBLE) AS value
FROM top WHERE content NOT IN (SELECT term FROM stop_terms WHERE list_name = 'serving')
  AND regexp_matches(content, '[a-zA-Z0-9]{3,}')
