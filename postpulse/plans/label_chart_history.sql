-- Sentiment and category charts as they stood at the end of every day.
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM (
    SELECT unnest(generate_series(CAST(CAST(min(labelled_at) AS DATE) AS TIMESTAMP), CAST(CAST(max(labelled_at) AS DATE) AS TIMESTAMP), INTERVAL 1 DAY)) AS d FROM post_labels)
), latest AS (
  SELECT day, post_id, arg_max(struct_pack(s := sentiment, c := category), (labelled_at, label_id)) AS l
  FROM days JOIN post_labels ON CAST(labelled_at AS DATE) <= day GROUP BY day, post_id
), shown AS (
  SELECT day, 'sentiment' AS kind, l.s AS name FROM latest UNION ALL SELECT day, 'category', l.c FROM latest
), domain(kind, name) AS (
  VALUES ('sentiment', 'postive'), ('sentiment', 'negative'), ('sentiment', 'neutral'), ('category', 'tech'), ('category', 'sports'),
         ('category', 'TVshow'), ('category', 'business'), ('category', 'politics'), ('category', 'entertainment')
)
SELECT days.day, d.kind, d.name, count(s.name) AS value
FROM days CROSS JOIN domain d LEFT JOIN shown s ON s.day = days.day AND s.kind = d.kind AND s.name = d.name
GROUP BY ALL
