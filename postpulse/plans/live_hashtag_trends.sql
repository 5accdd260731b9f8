-- All-time top 50 hashtags per location (final snapshot).
WITH posts AS (
  SELECT post_id, any_value(location) AS location, any_value(text) AS text FROM feed_posts GROUP BY post_id
), lines AS (
  SELECT location, unnest(regexp_split_to_array(text, '[\r\n]+')) AS line FROM posts WHERE text IS NOT NULL
), toks AS (
  SELECT location, unnest(string_split(line, ' ')) AS token FROM lines
), counts AS (
  SELECT location, token AS tag, count(*) AS tag_count FROM toks WHERE contains(token, '#') GROUP BY location, token
)
SELECT * FROM (
  SELECT location, CAST(row_number() OVER (PARTITION BY location ORDER BY tag_count DESC, tag) AS INTEGER) AS rank,
         tag, tag_count FROM counts
) WHERE rank <= 50
