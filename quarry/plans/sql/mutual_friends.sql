-- Pairs of users with the most common listers.
WITH e AS (
  SELECT DISTINCT "user" AS owner, friend
  FROM (SELECT "user", unnest(coalesce(friends, [])) AS friend FROM friend_lists) WHERE friend IS NOT NULL
)
SELECT count(*) AS common, a.friend AS u1, b.friend AS u2
FROM e a JOIN e b ON a.owner = b.owner AND a.friend < b.friend
GROUP BY a.friend, b.friend ORDER BY common DESC, u1 DESC, u2 DESC LIMIT 49
