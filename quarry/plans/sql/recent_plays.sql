-- Each user's newest 100 played tracks, newest first.
SELECT user_id, list(track_id ORDER BY ts DESC, track_id DESC) FILTER (WHERE rn <= 100) AS tracks FROM (
  SELECT user_id, ts, track_id, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, track_id DESC) AS rn
  FROM plays
) GROUP BY user_id
