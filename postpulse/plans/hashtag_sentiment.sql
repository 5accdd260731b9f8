-- Current sentiment of the posts using each hashtag, per location, with its share of the tag's labelled posts.
WITH posts AS (
  SELECT post_id, any_value(location) AS location, any_value(text) AS text FROM feed_posts GROUP BY post_id
), latest AS (
  SELECT post_id, sentiment FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY labelled_at DESC, label_id DESC) AS r FROM post_labels
  ) WHERE r = 1 AND sentiment IN ('postive', 'negative', 'neutral')
), tags AS (
  SELECT DISTINCT p.post_id, p.location, l.sentiment, unnest(list_filter(string_split(line, ' '), lambda t: contains(t, '#'))) AS tag
  FROM (SELECT post_id, location, unnest(regexp_split_to_array(text, '[\r\n]+')) AS line FROM posts WHERE text IS NOT NULL) p
  JOIN latest l USING (post_id)
), counts AS (
  SELECT location, tag, sentiment, count(*) AS posts FROM tags GROUP BY location, tag, sentiment
)
SELECT location, tag, sentiment, posts, posts / sum(posts) OVER (PARTITION BY location, tag) AS share FROM counts
