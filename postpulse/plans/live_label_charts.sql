-- Sentiment and category charts of every place from the posts' current labels, zeros kept.
WITH latest AS (
  SELECT post_id, sentiment, category FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY labelled_at DESC, label_id DESC) AS r FROM post_labels
  ) WHERE r = 1
), posts AS (SELECT post_id, any_value(location) AS location FROM feed_posts GROUP BY post_id),
shown AS (
  SELECT location, 'sentiment' AS kind, sentiment AS name FROM latest JOIN posts USING (post_id)
  UNION ALL SELECT location, 'category', category FROM latest JOIN posts USING (post_id)
), domain(kind, name, position) AS (
  VALUES ('sentiment', 'postive', 1), ('sentiment', 'negative', 2), ('sentiment', 'neutral', 3), ('category', 'tech', 1), ('category', 'sports', 2),
         ('category', 'TVshow', 3), ('category', 'business', 4), ('category', 'politics', 5), ('category', 'entertainment', 6)
)
SELECT f.location, d.kind, d.name, d.position, count(s.name) AS value
FROM feed_places f CROSS JOIN domain d LEFT JOIN shown s ON s.location = f.location AND s.kind = d.kind AND s.name = d.name
GROUP BY ALL
