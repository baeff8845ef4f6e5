WITH points AS (
  SELECT pair, time, arg_max(struct_pack(rate := exchange_rate), write_id).rate AS exchange_rate FROM exchange_rates
  WHERE time > TIMESTAMP '2024-02-01' AND time < TIMESTAMP '2024-02-08' GROUP BY ALL),
numbered AS (SELECT pair, row_number() OVER (PARTITION BY pair ORDER BY time) AS seq, time, exchange_rate FROM points)
SELECT pair, seq, time, exchange_rate FROM numbered WHERE seq <= 4
