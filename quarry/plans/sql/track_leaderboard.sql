-- Tracks with 5 to 50 plays and their 0-based rank by plays.
SELECT track_id, score, rank FROM (
  SELECT track_id, count(*) AS score, (row_number() OVER (ORDER BY count(*) DESC, track_id) - 1) AS rank
  FROM plays GROUP BY track_id
) WHERE score BETWEEN 5 AND 50
