-- The Sentiment chart rows.
WITH latest AS (
  SELECT post_id, sentiment, category FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY labelled_at DESC, label_id DESC) AS r FROM post_labels
  ) WHERE r = 1
)
SELECT 'Newyork' AS location, 'Sentiment Newyork' AS graph_title, CAST(d.position AS INTEGER) AS position, d.name, count(l.post_id) AS value
FROM (VALUES ('postive', 1), ('negative', 2), ('neutral', 3)) AS d(name, position) LEFT JOIN latest l ON l.sentiment = d.name GROUP BY d.name, d.position
