-- Share of card-paid trips with a normal-approximation 95% interval.
WITH a AS (SELECT count(*) AS n, count(*) FILTER (WHERE payment_type = 1) / count(*) AS p
           FROM trips WHERE payment_type IS NOT NULL),
b AS (SELECT n, p, sqrt(p * (1 - p) / n) AS se FROM a)
SELECT n, p, se, p - 1.959963984540054 * se AS lo, p + 1.959963984540054 * se AS hi FROM b
