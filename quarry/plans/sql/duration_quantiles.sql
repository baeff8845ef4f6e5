-- Interpolated percentiles of trip duration.
WITH d AS (
  SELECT (epoch_us(dropoff_time::TIMESTAMP) - epoch_us(pickup_time::TIMESTAMP)) / 60000000.0 AS duration
  FROM trips WHERE pickup_time IS NOT NULL AND dropoff_time IS NOT NULL
)
SELECT unnest([0.1, 0.25, 0.5, 0.75, 0.9]) AS p,
       unnest(quantile_cont(duration, [0.1, 0.25, 0.5, 0.75, 0.9])) AS value
FROM d
