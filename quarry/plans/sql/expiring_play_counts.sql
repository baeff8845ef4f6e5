-- Play counters per user and ttl over runs of plays with gaps at most ttl.
WITH t AS (SELECT * FROM (VALUES (10), (60), (300)) v(ttl)),
p AS (
  SELECT user_id, ttl, ts, lag(ts) OVER (PARTITION BY user_id, ttl ORDER BY ts) AS prev
  FROM plays, t WHERE ts IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > ttl THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id, ttl ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid
  FROM p
)
SELECT user_id, ttl::INTEGER AS ttl, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS plays
FROM s GROUP BY user_id, ttl, sid
