-- Thirty equal-width bins of trip duration as a density.
WITH d AS (
  SELECT (epoch_us(dropoff_time::TIMESTAMP) - epoch_us(pickup_time::TIMESTAMP)) / 60000000.0 AS duration
  FROM trips WHERE pickup_time IS NOT NULL AND dropoff_time IS NOT NULL
), s AS (SELECT min(duration) AS lo, max(duration) AS hi, count(*) AS n, (max(duration) - min(duration)) / 30 AS w FROM d),
b AS (
  SELECT least(greatest(
           CASE WHEN duration < s.lo + (f - 1) * s.w THEN f - 1 ELSE f END, 1), 30) AS bin
  FROM (SELECT duration, CASE WHEN duration >= s.lo + r * s.w THEN r + 1 ELSE r END AS f
        FROM (SELECT duration, floor((duration - s.lo) / s.w)::INTEGER + 1 AS r FROM d, s), s), s
), c AS (SELECT bin, count(*) AS rows FROM b GROUP BY bin)
SELECT g.bin::INTEGER AS bin, s.lo + (g.bin - 1) * s.w AS lo, s.lo + g.bin * s.w AS hi,
       coalesce(c.rows, 0) AS rows, coalesce(c.rows, 0) / (s.n * s.w) AS density
FROM range(1, 31) g(bin) CROSS JOIN s LEFT JOIN c ON c.bin = g.bin ORDER BY bin
