WITH counts AS (
    SELECT date_trunc('week', to_timestamp(ts) AT TIME ZONE 'UTC')::DATE AS week, track_id, count(*) AS plays FROM plays GROUP BY ALL
), charts AS (
    SELECT *, row_number() OVER (PARTITION BY week ORDER BY plays DESC, track_id) AS rank FROM counts QUALIFY rank <= 40
)
SELECT c.week, c.rank::INT AS rank, c.track_id, t.name, t.artist, c.plays,
       (SELECT p.rank FROM charts p WHERE p.track_id = c.track_id AND p.week = c.week - 7)::INT AS last_rank,
       (SELECT min(p.rank) FROM charts p WHERE p.track_id = c.track_id AND p.week <= c.week)::INT AS peak,
       (SELECT count(*) FROM charts p WHERE p.track_id = c.track_id AND p.week <= c.week) AS weeks
FROM charts c LEFT JOIN (SELECT * FROM catalogue WHERE kind = 'track') t ON t.id = c.track_id
