-- Ids listed most often, repeats within a list counted.
SELECT friend AS "user", count(*) AS in_degree
FROM (SELECT unnest(coalesce(friends, [])) AS friend FROM friend_lists)
WHERE friend IS NOT NULL GROUP BY friend ORDER BY in_degree DESC, "user" ASC LIMIT 49
