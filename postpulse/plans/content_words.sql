-- The words the live word counter counts.
WITH posts AS (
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
)
SELECT post_id, words FROM words
