-- Latest rating per user and movie: largest ts, then largest rating.
SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts
FROM ratings GROUP BY user_id, movie_id
