-- Cards for the nine best matches of every 'search' request.
WITH videos AS (
  SELECT video_id, any_value(snippet) AS snippet, any_value(content_details) AS content_details
  FROM video_catalog WHERE kind = 'video' GROUP BY video_id
), title_words AS (
  SELECT DISTINCT video_id, unnest(regexp_extract_all(lower(snippet.title), '[\p{L}\p{N}]+')) AS word
  FROM videos WHERE snippet.title IS NOT NULL
), phrase_words AS (
  SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(phrase), '[\p{L}\p{N}]+')) AS word FROM video_queries WHERE action = 'search'
), scores AS (
  SELECT query_id, video_id, CAST(count(*) AS INTEGER) AS score FROM phrase_words JOIN title_words USING (word)
  GROUP BY query_id, video_id
), hits AS (
  SELECT * FROM (
    SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, video_id) AS INTEGER) AS rank,
           video_id, score FROM scores) WHERE rank <= 9
)
SELECT h.query_id, h.rank, h.video_id, h.score, v.snippet.title AS title, 'https://www.youtube.com/watch?v=' || h.video_id AS url,
       CASE WHEN regexp_matches(v.content_details.duration, '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?\z') AND regexp_matches(v.content_details.duration, '\d') THEN CAST(floor((coalesce(TRY_CAST(regexp_extract(v.content_details.duration, '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?\z', 1) AS BIGINT), 0) * 604800 + coalesce(TRY_CAST(regexp_extract(v.content_details.duration, '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?\z', 2) AS BIGINT), 0) * 86400 + coalesce(TRY_CAST(regexp_extract(v.content_details.duration, '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?\z', 3) AS BIGINT), 0) * 3600 + coalesce(TRY_CAST(regexp_extract(v.content_details.duration, '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?\z', 4) AS BIGINT), 0) * 60 + coalesce(TRY_CAST(regexp_extract(v.content_details.duration, '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?\z', 5) AS BIGINT), 0) * 1) / 60) AS BIGINT) END AS duration_minutes, v.snippet.thumbnails.high.url AS thumbnail
FROM hits h JOIN videos v USING (video_id)
