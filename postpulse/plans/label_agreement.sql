-- Posts that both the model and a reviewer labelled, for every pair of their latest valid values.
WITH domains(kind, value) AS (
  VALUES ('sentiment', 'postive'), ('sentiment', 'negative'), ('sentiment', 'neutral'),
         ('category', 'tech'), ('category', 'sports'), ('category', 'TVshow'),
         ('category', 'business'), ('category', 'politics'), ('category', 'entertainment')
), given AS (
  SELECT post_id, labeller, labelled_at, label_id, 'sentiment' AS kind, sentiment AS value FROM post_labels
  UNION ALL
  SELECT post_id, labeller, labelled_at, label_id, 'category', category FROM post_labels
), latest AS (
  SELECT * FROM given SEMI JOIN domains USING (kind, value)
  QUALIFY row_number() OVER (PARTITION BY post_id, labeller, kind ORDER BY labelled_at DESC, label_id DESC) = 1
), both_labelled AS (
  SELECT m.kind, m.value AS model_value, r.value AS reviewer_value
  FROM latest m JOIN latest r USING (post_id, kind) WHERE m.labeller = 'model' AND r.labeller = 'reviewer'
)
SELECT d.kind, d.model_value, d.reviewer_value, count(l.kind) AS posts,
       count(l.kind) / nullif(sum(count(l.kind)) OVER (PARTITION BY d.kind, d.model_value), 0) AS share
FROM (SELECT a.kind, a.value AS model_value, b.value AS reviewer_value FROM domains a JOIN domains b USING (kind)) d
LEFT JOIN both_labelled l USING (kind, model_value, reviewer_value)
GROUP BY d.kind, d.model_value, d.reviewer_value
