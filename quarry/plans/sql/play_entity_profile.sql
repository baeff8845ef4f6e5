SELECT user_id, arg_max(track_id, (ts, track_id)) AS last_track,
  arg_max(artist_id, (ts, artist_id)) FILTER (WHERE artist_id IS NOT NULL) AS last_artist,
  max(ts) AS last_ts, count(*) AS plays
FROM plays GROUP BY user_id
