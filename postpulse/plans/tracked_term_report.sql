-- Posts, authors and current moods per tracked term and UTC day, days without matches included.
WITH posts AS (
  SELECT post_id, any_value(ts) AS ts, any_value(lang) AS lang, any_value(text) AS text, any_value(user_id) AS user_id
  FROM feed_posts GROUP BY post_id
), mood AS (
  SELECT post_id, sentiment FROM post_labels
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY labelled_at DESC, label_id DESC) = 1
), matched AS (
  SELECT t.term_id, CAST(p.ts AT TIME ZONE 'UTC' AS DATE) AS day, p.user_id, m.sentiment
  FROM tracked_terms t JOIN posts p
    ON (t.lang IS NULL OR p.lang = t.lang)
   AND p.ts >= CAST(t.since_day AS TIMESTAMP) AT TIME ZONE 'UTC'
   AND CASE WHEN t.term = '#' THEN contains(p.text, '#')
            ELSE regexp_matches(lower(p.text), '(^|[^\p{L}\p{N}_])'
                 || regexp_replace(lower(t.term), '([\\.^$|?*+()\[\]{}])', '\\\1', 'g') || '($|[^\p{L}\p{N}_])') END
  LEFT JOIN mood m USING (post_id)
), days AS (
  SELECT term_id, term, CAST(unnest(generate_series(CAST(since_day AS TIMESTAMP),
         (SELECT CAST(CAST(max(ts) AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) FROM feed_posts), INTERVAL 1 DAY)) AS DATE) AS day
  FROM tracked_terms
)
SELECT d.term_id, d.day, d.term, count(m.term_id) AS posts, count(DISTINCT m.user_id) AS authors,
       count(*) FILTER (m.sentiment = 'postive') AS postive, count(*) FILTER (m.sentiment = 'negative') AS negative,
       count(*) FILTER (m.sentiment = 'neutral') AS neutral
FROM days d LEFT JOIN matched m USING (term_id, day) GROUP BY d.term_id, d.day, d.term
