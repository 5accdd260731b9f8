-- One read, two results: all-time top 50 hashtags and content words per location.
WITH t_posts AS (
  SELECT post_id, any_value(location) AS location, any_value(text) AS text FROM feed_posts GROUP BY post_id
), t_lines AS (
  SELECT location, unnest(regexp_split_to_array(text, '[\r\n]+')) AS line FROM t_posts WHERE text IS NOT NULL
), t_toks AS (
  SELECT location, unnest(string_split(line, ' ')) AS token FROM t_lines
), t_counts AS (
  SELECT location, token AS tag, count(*) AS tag_count FROM t_toks WHERE contains(token, '#') GROUP BY location, token
),
posts AS (
  SELECT post_id, any_value(location) AS location, any_value(text) AS text FROM feed_posts GROUP BY post_id
), payload AS (
  SELECT post_id, location,
         lower(array_to_string(list_transform(regexp_split_to_array(text, '[\r\n]+'),
                                              lambda l: string_split(l, '%#%')[-1]), chr(10))) AS p
  FROM posts WHERE text IS NOT NULL
), spaced AS (
  SELECT post_id, location,
         regexp_replace(regexp_replace(p, '(n''t|''(?:s|m|d|ll|re|ve))([^\p{L}\p{N}]|$)', ' \1 \2', 'g'),
                        '(n''t|''(?:s|m|d|ll|re|ve))([^\p{L}\p{N}]|$)', ' \1 \2', 'g') AS s
  FROM payload
), stop AS (
  SELECT list(DISTINCT term) AS terms FROM stop_terms WHERE list_name = 'counting'
), tokenized AS (
  SELECT post_id, location,
         regexp_extract_all(s, '//[^\t-\r\x1c-\x1f\x85\p{Z}]*|''?[\p{L}\p{N}_]+(?:[-./''][\p{L}\p{N}_]+)*|\.\.\.|[^\t-\r\x1c-\x1f\x85\p{Z}]') AS tokens
  FROM spaced
), words AS (
  SELECT post_id, location, list_filter(tokens, lambda t: NOT list_contains(stop.terms, t) AND t NOT IN ('http', 'https') AND NOT contains(t, '//')
                   AND NOT list_contains(['/', '//', '^', '-', '+', '<', '>', '{', '}', '*', ',', '.', ':', ';', '?', '(', ')', '[', ']', '&', '!', '@', '|', '#', '$', '%', '"', '""', '''', '''''', '`', '``'], t) AND t NOT IN (' ', 'rt', '''', 'n''t') AND t <> '') AS words FROM tokenized, stop
), counts AS (
  SELECT location, word, count(*) AS word_count FROM (SELECT location, unnest(words) AS word FROM words) GROUP BY location, word
)
SELECT location, 'tag' AS kind, rank, tag AS term, tag_count AS term_count FROM (
  SELECT location, CAST(row_number() OVER (PARTITION BY location ORDER BY tag_count DESC, tag) AS INTEGER) AS rank, tag, tag_count FROM t_counts
) WHERE rank <= 50
UNION ALL
SELECT location, 'word' AS kind, rank, word AS term, word_count AS term_count FROM (
  SELECT location, CAST(row_number() OVER (PARTITION BY location ORDER BY word_count DESC, word) AS INTEGER) AS rank, word, word_count FROM counts
) WHERE rank <= 50
