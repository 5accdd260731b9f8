-- The 30 commonest words in the newest posts returned by stored #COVID19 searches.
WITH valid AS (
  SELECT page_id, query_term, CAST(body AS JSON) AS j FROM search_pages
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
    AND json_type(CAST(body AS JSON), '$.statuses') = 'ARRAY'
), statuses AS (
  SELECT page_id, query_term, unnest(range(CAST(json_array_length(j, '$.statuses') AS BIGINT))) AS i, j FROM valid
), parsed AS (
  SELECT page_id, CAST(i + 1 AS INTEGER) AS status_pos, query_term,
         TRY_CAST(json_extract(j, '$.statuses[' || i || '].id') AS BIGINT) AS post_id,
         CAST(strptime(json_extract_string(j, '$.statuses[' || i || '].created_at'), '%a %b %d %H:%M:%S %z %Y') AS TIMESTAMPTZ) AS created_at,
         json_extract_string(j, '$.statuses[' || i || '].text') AS text,
         json_extract_string(j, '$.statuses[' || i || '].lang') AS lang,
         TRY_CAST(json_extract(j, '$.statuses[' || i || '].user.id') AS BIGINT) AS user_id,
         json_extract_string(j, '$.statuses[' || i || '].user.screen_name') AS screen_name
  FROM statuses
), stop AS (
  SELECT list(DISTINCT term) AS terms FROM stop_terms WHERE list_name = 'counting'
), posts AS (
  SELECT post_id, max(created_at) AS ts, max(text) AS text FROM parsed
  WHERE query_term = '#COVID19' AND post_id IS NOT NULL GROUP BY post_id HAVING max(text) IS NOT NULL
), ranked AS (
  SELECT * FROM (SELECT row_number() OVER (ORDER BY ts DESC NULLS LAST, post_id DESC) AS rank, text FROM posts) WHERE rank <= 1000
), worded AS (
  SELECT rank, list_filter(string_split(lower(trim(regexp_replace(regexp_replace(regexp_replace(text, '[0-9A-Za-z][\p{L}\p{N}_]*://[^\t-\r\x1c-\x1f\x85\p{Z}]+', '', 'g'), '[^0-9A-Za-z \t]', '', 'g'), '[ \t]+', ' ', 'g'))), ' '), lambda w: w <> '' AND NOT list_contains(stop.terms, w)) AS words
  FROM ranked, stop
), numbered AS (
  SELECT words, coalesce(sum(len(words)) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM worded
), occ AS (
  SELECT unnest(words) AS word, before + generate_subscripts(words, 1) AS seq FROM numbered
), tally AS (
  SELECT word AS content, count(*) AS content_count, min(seq) AS first_seen FROM occ GROUP BY word
)
SELECT * FROM (
  SELECT 'Newyork' AS location, CAST(row_number() OVER (ORDER BY content_count DESC, first_seen) AS INTEGER) AS rank,
         content, content_count FROM tally
) WHERE rank <= 30
