-- Current category labels over the fixed domain.
WITH latest AS (
  SELECT post_id, sentiment, category FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY labelled_at DESC, label_id DESC) AS r FROM post_labels
  ) WHERE r = 1
)
SELECT d.name, CAST(d.position AS INTEGER) AS position, count(l.post_id) AS value
FROM (VALUES ('tech', 1), ('sports', 2), ('TVshow', 3), ('business', 4), ('politics', 5), ('entertainment', 6)) AS d(name, position) LEFT JOIN latest l ON l.category = d.name GROUP BY d.name, d.position
