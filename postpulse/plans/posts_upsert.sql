-- One row per post with first and last delivery and the number of deliveries.
SELECT post_id, any_value(user_id) AS user_id, any_value(ts) AS ts, any_value(location) AS location,
       any_value(lang) AS lang, any_value(text) AS text, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, count(*) AS deliveries
FROM feed_posts GROUP BY post_id
