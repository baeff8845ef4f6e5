-- Per user: distinct friends, their number, membership of id 1 and overlap with ids 1..10.
WITH f AS (
  SELECT "user", list_sort(list_distinct(list_filter(coalesce(friends, []), lambda x: x IS NOT NULL))) AS friends
  FROM friend_lists
)
SELECT "user", friends, len(friends)::INTEGER AS n_friends, list_contains(friends, 1) AS has_member,
       list_sort(list_filter(friends, lambda x: x BETWEEN 1 AND 10)) AS shared
FROM f
