-- The nine best title matches of every search phrase.
WITH videos AS (
  SELECT video_id, any_value(snippet) AS snippet, any_value(content_details) AS content_details
  FROM video_catalog WHERE kind = 'video' GROUP BY video_id
), title_words AS (
  SELECT DISTINCT video_id, unnest(regexp_extract_all(lower(snippet.title), '[\p{L}\p{N}]+')) AS word
  FROM videos WHERE snippet.title IS NOT NULL
), phrase_words AS (
  SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(phrase), '[\p{L}\p{N}]+')) AS word FROM video_queries
), scores AS (
  SELECT query_id, video_id, CAST(count(*) AS INTEGER) AS score FROM phrase_words JOIN title_words USING (word)
  GROUP BY query_id, video_id
), hits AS (
  SELECT * FROM (
    SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, video_id) AS INTEGER) AS rank,
           video_id, score FROM scores) WHERE rank <= 9
)
SELECT query_id, rank, video_id, score FROM hits
