-- For every listed id, the sorted distinct users whose list holds it.
SELECT friend, list_sort(list(DISTINCT "user")) AS listed_by
FROM (SELECT "user", unnest(coalesce(friends, [])) AS friend FROM friend_lists)
WHERE friend IS NOT NULL GROUP BY friend
