-- Each word's value on its last valid CSV line.
WITH parsed AS (
  SELECT line_id, line,
         regexp_matches(line, '^(?:"(?:[^"]|"")*"|[^,"]*),(?:"(?:[^"]|"")*"|[^,"]*)$') AS two,
         regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$', 1) AS f1,
         regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$', 2) AS f2
  FROM freq_lines
), unquoted AS (
  SELECT line_id,
         CASE WHEN f1 LIKE '"%' THEN replace(f1[2:-2], '""', '"') ELSE f1 END AS word,
         CASE WHEN f2 LIKE '"%' THEN replace(f2[2:-2], '""', '"') ELSE f2 END AS freq_text
  FROM parsed WHERE two AND line <> ''
), valid AS (
  SELECT line_id, word, CAST(freq_text AS BIGINT) AS freq FROM unquoted WHERE regexp_matches(freq_text, '^[+-]?[0-9]+$')
), latest AS (
  SELECT word, arg_max(freq, line_id) AS freq FROM valid GROUP BY word
)
SELECT word, freq FROM latest
