-- Whole minutes of each video's ISO-8601 duration.
WITH videos AS (
  SELECT video_id, any_value(snippet) AS snippet, any_value(content_details) AS content_details
  FROM video_catalog WHERE kind = 'video' GROUP BY video_id
)
SELECT video_id, content_details.duration AS duration, CASE WHEN regexp_matches(content_details.duration, '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?\z') AND regexp_matches(content_details.duration, '\d') THEN CAST(floor((coalesce(TRY_CAST(regexp_extract(content_details.duration, '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?\z', 1) AS BIGINT), 0) * 604800 + coalesce(TRY_CAST(regexp_extract(content_details.duration, '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?\z', 2) AS BIGINT), 0) * 86400 + coalesce(TRY_CAST(regexp_extract(content_details.duration, '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?\z', 3) AS BIGINT), 0) * 3600 + coalesce(TRY_CAST(regexp_extract(content_details.duration, '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?\z', 4) AS BIGINT), 0) * 60 + coalesce(TRY_CAST(regexp_extract(content_details.duration, '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?\z', 5) AS BIGINT), 0) * 1) / 60) AS BIGINT) END AS minutes FROM videos
