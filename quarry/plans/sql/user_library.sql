-- Library of the most active user, with catalogue names.
WITH u AS (SELECT user_id FROM plays GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1),
ids AS (
  SELECT track_id AS id FROM plays WHERE user_id = (SELECT user_id FROM u)
  UNION SELECT artist_id FROM plays WHERE user_id = (SELECT user_id FROM u) AND artist_id IS NOT NULL
)
SELECT c.id, c.kind, c.name, c.artist FROM ids JOIN catalogue c ON c.id = ids.id
ORDER BY c.artist NULLS LAST, c.name NULLS LAST, c.id LIMIT 40
