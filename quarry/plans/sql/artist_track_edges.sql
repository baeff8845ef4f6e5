-- artist_id to track_id weights by play count, top 100 per source, normalised.
WITH c AS (
  SELECT artist_id AS src, track_id AS dst, count(*) AS cnt FROM plays
  WHERE artist_id IS NOT NULL AND track_id IS NOT NULL GROUP BY ALL
), k AS (
  SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY src ORDER BY cnt DESC, dst ASC) <= 100
)
SELECT src, dst, cnt / sum(cnt) OVER (PARTITION BY src) AS weight FROM k
