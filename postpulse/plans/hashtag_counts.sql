-- Occurrences of each hashtag token over distinct posts.
WITH posts AS (
  SELECT post_id, any_value(text) AS text FROM feed_posts GROUP BY post_id
), lines AS (
  SELECT unnest(regexp_split_to_array(text, '[\r\n]+')) AS line FROM posts WHERE text IS NOT NULL
), toks AS (
  SELECT unnest(string_split(line, ' ')) AS token FROM lines
)
SELECT token AS tag, count(*) AS tag_count FROM toks WHERE contains(token, '#') GROUP BY token
