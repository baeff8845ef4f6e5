WITH entries AS (
    SELECT DISTINCT "user", unnest(friends) AS friend FROM friend_lists
), lists AS (
    SELECT * FROM entries WHERE friend IS NOT NULL
), common AS (
    SELECT a."user", b."user" AS suggested, count(*) AS common
    FROM lists a JOIN lists b ON a.friend = b.friend AND a."user" <> b."user"
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY common DESC, suggested) AS rank
    FROM common c
    WHERE NOT EXISTS (SELECT 1 FROM lists l WHERE l."user" = c."user" AND l.friend = c.suggested)
)
SELECT "user", rank::INT AS rank, suggested, common FROM ranked WHERE rank <= 10
