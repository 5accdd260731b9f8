-- Distinct posts and raw rows per location.
SELECT location, count(DISTINCT post_id) AS posts, count(*) AS rows FROM feed_posts GROUP BY location
