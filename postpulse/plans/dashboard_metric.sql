-- The Trending chart document for Newyork, answered from the hashtag snapshot.
WITH posts AS (
  SELECT post_id, any_value(location) AS location, any_value(text) AS text FROM feed_posts GROUP BY post_id
), lines AS (
  SELECT location, unnest(regexp_split_to_array(text, '[\r\n]+')) AS line FROM posts WHERE text IS NOT NULL
), toks AS (
  SELECT location, unnest(string_split(line, ' ')) AS token FROM lines
), counts AS (
  SELECT location, token AS tag, count(*) AS tag_count FROM toks WHERE contains(token, '#') GROUP BY location, token
), top AS (
  SELECT * FROM (
    SELECT location, CAST(row_number() OVER (PARTITION BY location ORDER BY tag_count DESC, tag) AS INTEGER) AS rank,
           tag, tag_count FROM counts) WHERE rank <= 50
), shown AS (
  SELECT location, rank, tag, CAST(tag_count AS DOUBLE) AS value FROM top
  WHERE tag_count IS NOT NULL AND tag NOT IN (SELECT term FROM stop_terms WHERE list_name = 'serving')
    AND regexp_matches(tag, '^#[a-zA-Z0-9]{3,}')
)
SELECT 'Trending' AS metric, 'Newyork' AS location,
       CAST(json_object('country', 'Newyork', 'graphTitle', 'Trending Topics in Newyork',
                        'xAxisLabels', coalesce(list(tag ORDER BY rank), []),
                        'xAxisTitle', 'Topics', 'yAxisTitle', 'Value',
                        'yAxisValues', coalesce(list(value ORDER BY rank), [])) AS VARCHAR) AS document
FROM shown WHERE location = 'Newyork'
