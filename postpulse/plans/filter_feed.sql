-- Posts passing their own location's subscription.
WITH posts AS (
  SELECT post_id, any_value(user_id) AS user_id, any_value(user_handle) AS user_handle, any_value(ts) AS ts,
         any_value(location) AS location, any_value(lang) AS lang, any_value(lon) AS lon, any_value(lat) AS lat,
         any_value(text) AS text
  FROM feed_posts GROUP BY post_id
), tested AS (
  SELECT p.post_id, p.location, list_contains(f.langs, p.lang) AS lang_ok,
         coalesce(p.lon BETWEEN f.west AND f.east AND p.lat BETWEEN f.south AND f.north, false) AS in_box,
         coalesce(len(list_filter(f.track, lambda t:
             CASE WHEN t = '#' THEN contains(p.text, '#')
                  ELSE regexp_matches(lower(p.text), '(^|[^\p{L}\p{N}_])' || regexp_replace(lower(t), '([\\.^$|?*+()\[\]{}])', '\\\1', 'g') || '($|[^\p{L}\p{N}_])') END)) > 0, false) AS has_term
  FROM posts p JOIN feed_places f USING (location)
)
SELECT post_id, location, in_box, has_term FROM tested WHERE coalesce(lang_ok, false) AND (in_box OR has_term)
