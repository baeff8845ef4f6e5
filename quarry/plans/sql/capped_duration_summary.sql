-- Trips on each side of a two-hour cap, mean and median below it.
WITH d AS (
  SELECT (epoch_us(dropoff_time::TIMESTAMP) - epoch_us(pickup_time::TIMESTAMP)) / 60000000.0 AS duration
  FROM trips WHERE pickup_time IS NOT NULL AND dropoff_time IS NOT NULL
)
SELECT count(*) FILTER (WHERE duration <= 120) AS below, count(*) FILTER (WHERE duration > 120) AS above,
       avg(duration) FILTER (WHERE duration <= 120) AS mean_below,
       quantile_cont(duration, 0.5) FILTER (WHERE duration <= 120) AS median_below
FROM d
