-- Count, mean, deviation, extremes and quartiles of three trip columns.
WITH long AS (
  SELECT 'trip_distance' AS "column", trip_distance::DOUBLE AS x FROM trips
  UNION ALL SELECT 'fare_amount', fare_amount::DOUBLE FROM trips
  UNION ALL SELECT 'tip_amount', tip_amount::DOUBLE FROM trips
), s AS (
  SELECT "column", count(x)::DOUBLE AS "count", avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS "min",
         quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS "max"
  FROM long GROUP BY "column"
)
UNPIVOT s ON "count", mean, stddev, "min", q1 AS "25%", q2 AS "50%", q3 AS "75%", "max" INTO NAME statistic VALUE value
