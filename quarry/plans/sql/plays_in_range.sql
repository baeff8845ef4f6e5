-- Per user, the four earliest plays strictly inside the first week of February 2024.
SELECT user_id, seq::INTEGER AS seq, ts, track_id FROM (
  SELECT user_id, ts, track_id,
         row_number() OVER (PARTITION BY user_id ORDER BY ts, track_id, artist_id NULLS FIRST) AS seq
  FROM plays WHERE ts > 1706745600 AND ts < 1707350400
) WHERE seq <= 4
