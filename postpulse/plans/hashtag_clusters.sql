-- Hashtags linked by at least three shared posts, grouped into connected components named by their smallest tag.
WITH RECURSIVE posts AS (
  SELECT post_id, any_value(text) AS text FROM feed_posts GROUP BY post_id
), tags AS (
  SELECT DISTINCT post_id, tag FROM (
    SELECT post_id, unnest(list_filter(string_split(line, ' '), lambda t: contains(t, '#'))) AS tag
    FROM (SELECT post_id, unnest(regexp_split_to_array(text, '[\r\n]+')) AS line FROM posts WHERE text IS NOT NULL))
), pairs AS (
  SELECT x.tag AS a, y.tag AS b FROM tags x JOIN tags y ON x.post_id = y.post_id AND x.tag < y.tag
  GROUP BY x.tag, y.tag HAVING count(*) >= 3
), edges AS (
  SELECT a, b FROM pairs UNION ALL SELECT b, a FROM pairs
), reach(tag, source) AS (
  SELECT DISTINCT a, a FROM edges
  UNION
  SELECT e.b, r.source FROM reach r JOIN edges e ON e.a = r.tag
), labelled AS (
  SELECT tag, min(source) AS cluster FROM reach GROUP BY tag
)
SELECT tag, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM labelled
