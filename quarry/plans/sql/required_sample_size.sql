-- Sample size for the card share within one percentage point at 95%.
WITH a AS (SELECT count(*) FILTER (WHERE payment_type = 1) / count(*) AS p FROM trips WHERE payment_type IS NOT NULL)
SELECT p, ceil(1.959963984540054 ^ 2 * p * (1 - p) / 0.0001)::BIGINT AS n_required FROM a
