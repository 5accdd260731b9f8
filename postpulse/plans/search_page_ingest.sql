-- One row per returned status of every valid stored search page.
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
)
SELECT * FROM parsed
