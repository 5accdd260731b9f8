-- Current sentiment labels of feed posts per place, zeros kept.
WITH latest AS (
  SELECT post_id, sentiment, category FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY labelled_at DESC, label_id DESC) AS r FROM post_labels
  ) WHERE r = 1
), posts AS (SELECT post_id, any_value(location) AS location FROM feed_posts GROUP BY post_id),
counted AS (
  SELECT p.location, l.sentiment, count(*) AS n FROM latest l JOIN posts p USING (post_id)
  WHERE l.sentiment IN ('postive', 'negative', 'neutral') GROUP BY p.location, l.sentiment
)
SELECT f.location, d.name AS sentiment, CAST(d.position AS INTEGER) AS position, coalesce(c.n, 0) AS value
FROM feed_places f CROSS JOIN (VALUES ('postive', 1), ('negative', 2), ('neutral', 3)) AS d(name, position) LEFT JOIN counted c ON c.location = f.location AND c.sentiment = d.name
