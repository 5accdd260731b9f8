-- Each label value's share of its labelled total.
WITH latest AS (
  SELECT post_id, sentiment, category FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY labelled_at DESC, label_id DESC) AS r FROM post_labels
  ) WHERE r = 1
), counts AS (
  SELECT 'sentiment' AS kind, d.name, count(l.post_id) AS value FROM (VALUES ('postive', 1), ('negative', 2), ('neutral', 3)) AS d(name, position) LEFT JOIN latest l ON l.sentiment = d.name GROUP BY d.name
  UNION ALL
  SELECT 'category' AS kind, d.name, count(l.post_id) AS value FROM (VALUES ('tech', 1), ('sports', 2), ('TVshow', 3), ('business', 4), ('politics', 5), ('entertainment', 6)) AS d(name, position) LEFT JOIN latest l ON l.category = d.name GROUP BY d.name
)
SELECT kind, name, value,
       CASE WHEN sum(value) OVER (PARTITION BY kind) = 0 THEN NULL
            ELSE round(CAST(100.0 * value / sum(value) OVER (PARTITION BY kind) AS DOUBLE), 1) END AS share
FROM counts
