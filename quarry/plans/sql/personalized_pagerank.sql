-- Personalised random-walk scores for the most active user, five rounds.
WITH p AS (SELECT * FROM plays),
u AS (SELECT user_id AS uid FROM plays GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1),
cl AS (
  SELECT a.track_id AS src, b.track_id AS dst, count(*) AS cnt
  FROM p a JOIN p b ON a.user_id = b.user_id AND a.track_id <> b.track_id AND abs(a.ts - b.ts) <= 420
  WHERE a.ts IS NOT NULL AND b.ts IS NOT NULL GROUP BY a.track_id, b.track_id
  QUALIFY row_number() OVER (PARTITION BY a.track_id ORDER BY count(*) DESC, b.track_id) <= 1000
),
ut AS (SELECT user_id AS src, track_id AS dst, count(*) AS cnt FROM p GROUP BY user_id, track_id
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, track_id) <= 1000),
ua AS (SELECT user_id AS src, artist_id AS dst, count(*) AS cnt FROM p WHERE artist_id IS NOT NULL GROUP BY user_id, artist_id
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist_id) <= 100),
art AS (SELECT artist_id AS src, track_id AS dst, count(*) AS cnt FROM p WHERE artist_id IS NOT NULL GROUP BY artist_id, track_id
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, track_id) <= 100),
edges AS (
  SELECT 'track' AS sk, src, 'track' AS dk, dst, cnt / sum(cnt) OVER (PARTITION BY src) AS w FROM cl
  UNION ALL SELECT 'user', src, 'track', dst, 0.5 * cnt / sum(cnt) OVER (PARTITION BY src) FROM ut
  UNION ALL SELECT 'user', src, 'artist', dst, 0.5 * cnt / sum(cnt) OVER (PARTITION BY src) FROM ua
  UNION ALL SELECT 'artist', src, 'track', dst, cnt / sum(cnt) OVER (PARTITION BY src) FROM art
),
lib AS (
  SELECT 'track' AS k, track_id AS v FROM p WHERE user_id = (SELECT uid FROM u)
  UNION SELECT 'artist', artist_id FROM p WHERE user_id = (SELECT uid FROM u) AND artist_id IS NOT NULL
),
x0 AS (SELECT 'user' AS k, (SELECT uid FROM u) AS v, 1.0::DOUBLE AS s UNION SELECT k, v, 1.0 FROM lib),
x1 AS (
  SELECT coalesce(w.k, r.k) AS k, coalesce(w.v, r.v) AS v, coalesce(w.s, 0) + coalesce(r.s, 0) AS s
  FROM (SELECT e.dk AS k, e.dst AS v, 0.85 * sum(e.w * x.s) AS s
        FROM x0 x JOIN edges e ON e.sk = x.k AND e.src = x.v GROUP BY ALL) w
  FULL JOIN (SELECT 'user' AS k, (SELECT uid FROM u) AS v, 0.15 AS s) r ON w.k = r.k AND w.v = r.v
),
x2 AS (
  SELECT coalesce(w.k, r.k) AS k, coalesce(w.v, r.v) AS v, coalesce(w.s, 0) + coalesce(r.s, 0) AS s
  FROM (SELECT e.dk AS k, e.dst AS v, 0.85 * sum(e.w * x.s) AS s
        FROM x1 x JOIN edges e ON e.sk = x.k AND e.src = x.v GROUP BY ALL) w
  FULL JOIN (SELECT 'user' AS k, (SELECT uid FROM u) AS v, 0.15 AS s) r ON w.k = r.k AND w.v = r.v
),
x3 AS (
  SELECT coalesce(w.k, r.k) AS k, coalesce(w.v, r.v) AS v, coalesce(w.s, 0) + coalesce(r.s, 0) AS s
  FROM (SELECT e.dk AS k, e.dst AS v, 0.85 * sum(e.w * x.s) AS s
        FROM x2 x JOIN edges e ON e.sk = x.k AND e.src = x.v GROUP BY ALL) w
  FULL JOIN (SELECT 'user' AS k, (SELECT uid FROM u) AS v, 0.15 AS s) r ON w.k = r.k AND w.v = r.v
),
x4 AS (
  SELECT coalesce(w.k, r.k) AS k, coalesce(w.v, r.v) AS v, coalesce(w.s, 0) + coalesce(r.s, 0) AS s
  FROM (SELECT e.dk AS k, e.dst AS v, 0.85 * sum(e.w * x.s) AS s
        FROM x3 x JOIN edges e ON e.sk = x.k AND e.src = x.v GROUP BY ALL) w
  FULL JOIN (SELECT 'user' AS k, (SELECT uid FROM u) AS v, 0.15 AS s) r ON w.k = r.k AND w.v = r.v
),
x5 AS (
  SELECT coalesce(w.k, r.k) AS k, coalesce(w.v, r.v) AS v, coalesce(w.s, 0) + coalesce(r.s, 0) AS s
  FROM (SELECT e.dk AS k, e.dst AS v, 0.85 * sum(e.w * x.s) AS s
        FROM x4 x JOIN edges e ON e.sk = x.k AND e.src = x.v GROUP BY ALL) w
  FULL JOIN (SELECT 'user' AS k, (SELECT uid FROM u) AS v, 0.15 AS s) r ON w.k = r.k AND w.v = r.v
)
SELECT k AS kind, v AS vertex, round(s, 5) AS score FROM x5 WHERE s > 0
