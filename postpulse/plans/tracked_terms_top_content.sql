-- The 30 commonest words in the newest posts of every tracked term, each with its own language, start day, depth and location.
WITH posts AS (
  SELECT post_id, any_value(ts) AS ts, any_value(lang) AS lang, any_value(text) AS text FROM feed_posts GROUP BY post_id
), stop AS (
  SELECT list(DISTINCT term) AS terms FROM stop_terms WHERE list_name = 'counting'
), matched AS (
  SELECT t.term_id, t.location, t.max_posts, p.post_id, p.ts, p.text
  FROM tracked_terms t JOIN posts p
    ON (t.lang IS NULL OR p.lang = t.lang)
   AND p.ts >= CAST(t.since_day AS TIMESTAMP) AT TIME ZONE 'UTC'
   AND CASE WHEN t.term = '#' THEN contains(p.text, '#')
            ELSE regexp_matches(lower(p.text), '(^|[^\p{L}\p{N}_])'
                 || regexp_replace(lower(t.term), '([\\.^$|?*+()\[\]{}])', '\\\1', 'g') || '($|[^\p{L}\p{N}_])') END
), ranked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY term_id ORDER BY ts DESC, post_id DESC) AS rank FROM matched
  ) WHERE rank <= max_posts
), worded AS (
  SELECT term_id, location, rank,
         list_filter(string_split(lower(trim(regexp_replace(regexp_replace(regexp_replace(p.text, '[0-9A-Za-z][\p{L}\p{N}_]*://[^\t-\r\x1c-\x1f\x85\p{Z}]+', '', 'g'), '[^0-9A-Za-z \t]', '', 'g'), '[ \t]+', ' ', 'g'))), ' '), lambda w: w <> '' AND NOT list_contains(stop.terms, w)) AS words
  FROM ranked p, stop
), numbered AS (
  SELECT term_id, location, words,
         coalesce(sum(len(words)) OVER (PARTITION BY term_id ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM worded
), occ AS (
  SELECT term_id, location, unnest(words) AS word, before + generate_subscripts(words, 1) AS seq FROM numbered
), tally AS (
  SELECT term_id, location, word AS content, count(*) AS content_count, min(seq) AS first_seen
  FROM occ GROUP BY term_id, location, word
)
SELECT * FROM (
  SELECT CAST(term_id AS INTEGER) AS term_id, location,
         CAST(row_number() OVER (PARTITION BY term_id ORDER BY content_count DESC, first_seen) AS INTEGER) AS rank,
         content, content_count
  FROM tally
) WHERE rank <= 30
