-- Catalogue name, artist and kind of every played track id.
SELECT t.track_id, c.name, c.artist, c.kind
FROM (SELECT DISTINCT track_id FROM plays) t LEFT JOIN catalogue c ON c.id = t.track_id
