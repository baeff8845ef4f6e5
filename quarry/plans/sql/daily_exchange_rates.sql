WITH points AS (
    SELECT pair, time, arg_max({'rate': exchange_rate}, write_id).rate AS rate FROM exchange_rates GROUP BY ALL
)
SELECT pair, time::DATE AS day, arg_min(rate, time) AS open, max(rate) AS high, min(rate) AS low, arg_max(rate, time) AS close, count(*) AS points
FROM points WHERE rate IS NOT NULL GROUP BY ALL
