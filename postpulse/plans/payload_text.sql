-- Text after the last '%#%' of each line.
WITH posts AS (
  SELECT post_id, any_value(text) AS text FROM feed_posts GROUP BY post_id
), lines AS (
  SELECT post_id, unnest(regexp_split_to_array(text, '[\r\n]+')) AS line,
         generate_subscripts(regexp_split_to_array(text, '[\r\n]+'), 1) AS line_no
  FROM posts WHERE text IS NOT NULL
)
SELECT post_id, CAST(line_no AS INTEGER) AS line_no, string_split(line, '%#%')[-1] AS payload FROM lines
