-- Track-to-track co-listening weights within 420 s, top 40 per track, normalised.
WITH p AS (SELECT user_id, track_id, ts FROM plays WHERE ts IS NOT NULL),
c AS (
  SELECT a.track_id AS src, b.track_id AS dst, count(*) AS cnt
  FROM p a JOIN p b ON a.user_id = b.user_id AND a.track_id <> b.track_id AND abs(a.ts - b.ts) <= 420
  GROUP BY ALL
), k AS (
  SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY src ORDER BY cnt DESC, dst ASC) <= 40
)
SELECT src, dst, cnt / sum(cnt) OVER (PARTITION BY src) AS weight FROM k
