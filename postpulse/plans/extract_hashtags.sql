-- Tokens containing '#', with their line and position.
WITH posts AS (
  SELECT post_id, any_value(text) AS text FROM feed_posts GROUP BY post_id
), lines AS (
  SELECT post_id, unnest(regexp_split_to_array(text, '[\r\n]+')) AS line,
         generate_subscripts(regexp_split_to_array(text, '[\r\n]+'), 1) AS line_no
  FROM posts WHERE text IS NOT NULL
), toks AS (
  SELECT post_id, line_no, generate_subscripts(string_split(line, ' '), 1) AS pos,
         unnest(string_split(line, ' ')) AS token
  FROM lines
)
SELECT post_id, CAST(line_no AS INTEGER) AS line_no, CAST(pos AS INTEGER) AS pos, token AS tag
FROM toks WHERE contains(token, '#')
