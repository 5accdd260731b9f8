-- Each post's latest label with both values inside their domains.
SELECT post_id, arg_max(label_id, (labelled_at, label_id)) AS label_id, max(labelled_at) AS labelled_at,
       arg_max(labeller, (labelled_at, label_id)) AS labeller, arg_max(sentiment, (labelled_at, label_id)) AS sentiment,
       arg_max(category, (labelled_at, label_id)) AS category
FROM post_labels
WHERE sentiment IN ('postive', 'negative', 'neutral')
  AND category IN ('tech', 'sports', 'TVshow', 'business', 'politics', 'entertainment')
GROUP BY post_id
