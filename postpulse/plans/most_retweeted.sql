-- The 20 most retweeted posts of every search term, with their growth between the first and the last known count.
WITH valid AS (
  SELECT page_id, query_term, fetched_at, CAST(body AS JSON) AS j FROM search_pages
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
    AND json_type(CAST(body AS JSON), '$.statuses') = 'ARRAY'
), statuses AS (
  SELECT page_id, query_term, fetched_at, unnest(CAST(json_extract(j, '$.statuses') AS JSON[])) AS s,
         unnest(range(CAST(json_array_length(j, '$.statuses') AS BIGINT))) AS i FROM valid
), parsed AS (
  SELECT query_term, (fetched_at, page_id, i) AS seen, TRY_CAST(s -> '$.id' AS BIGINT) AS post_id,
         CASE WHEN json_type(s, '$.retweet_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(s -> '$.retweet_count' AS BIGINT) END AS n,
         s ->> '$.text' AS text, s ->> '$.user.screen_name' AS screen_name
  FROM statuses
), posts AS (
  SELECT post_id, arg_max(n, seen) FILTER (n IS NOT NULL) AS retweets, arg_min(n, seen) FILTER (n IS NOT NULL) AS earliest,
         arg_min(screen_name, seen) FILTER (screen_name IS NOT NULL) AS screen_name, arg_min(text, seen) FILTER (text IS NOT NULL) AS text
  FROM parsed WHERE post_id IS NOT NULL GROUP BY post_id
), terms AS (SELECT DISTINCT query_term, post_id FROM parsed)
SELECT query_term, CAST(row_number() OVER (PARTITION BY query_term ORDER BY retweets DESC, post_id DESC) AS INTEGER) AS rank,
       post_id, retweets, retweets - earliest AS gained, screen_name, text
FROM terms JOIN posts USING (post_id) WHERE retweets IS NOT NULL
QUALIFY rank <= 20
