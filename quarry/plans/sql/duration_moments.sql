-- Mean trip duration, its standard error and sample size (the t bounds are checked in the tests).
WITH d AS (
  SELECT (epoch_us(dropoff_time::TIMESTAMP) - epoch_us(pickup_time::TIMESTAMP)) / 60000000.0 AS duration
  FROM trips WHERE pickup_time IS NOT NULL AND dropoff_time IS NOT NULL
)
SELECT count(*) AS n, avg(duration) AS mean, stddev_samp(duration) / sqrt(count(*)) AS se FROM d
