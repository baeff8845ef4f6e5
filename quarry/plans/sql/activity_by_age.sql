-- Questions and answers per known user age.
WITH rows AS (
  SELECT file, line FROM forum_dump WHERE regexp_matches(line, '^\s*<row ')
), posts AS (
  SELECT TRY_CAST(CASE WHEN regexp_matches(line, '\sId="') THEN regexp_extract(line, '\sId="([^"]*)"', 1) END AS BIGINT) AS id,
         TRY_CAST(CASE WHEN regexp_matches(line, '\sPostTypeId="') THEN regexp_extract(line, '\sPostTypeId="([^"]*)"', 1) END AS INTEGER) AS post_type_id,
         TRY_CAST(CASE WHEN regexp_matches(line, '\sCreationDate="') THEN regexp_extract(line, '\sCreationDate="([^"]*)"', 1) END AS TIMESTAMP) AS creation_time,
         TRY_CAST(CASE WHEN regexp_matches(line, '\sScore="') THEN regexp_extract(line, '\sScore="([^"]*)"', 1) END AS INTEGER) AS score,
         CASE WHEN regexp_matches(line, '\sTags="') THEN regexp_extract_all(regexp_extract(line, '\sTags="([^"]*)"', 1), '&lt;(.*?)&gt;', 1) END AS tags,
         TRY_CAST(CASE WHEN regexp_matches(line, '\sOwnerUserId="') THEN regexp_extract(line, '\sOwnerUserId="([^"]*)"', 1) END AS BIGINT) AS owner_user_id,
         TRY_CAST(CASE WHEN regexp_matches(line, '\sParentId="') THEN regexp_extract(line, '\sParentId="([^"]*)"', 1) END AS BIGINT) AS parent_id,
         TRY_CAST(CASE WHEN regexp_matches(line, '\sFavoriteCount="') THEN regexp_extract(line, '\sFavoriteCount="([^"]*)"', 1) END AS INTEGER) AS favorite_count
  FROM rows WHERE starts_with(file, 'posts')
), users AS (
  SELECT TRY_CAST(CASE WHEN regexp_matches(line, '\sId="') THEN regexp_extract(line, '\sId="([^"]*)"', 1) END AS BIGINT) AS id,
         TRY_CAST(CASE WHEN regexp_matches(line, '\sAge="') THEN regexp_extract(line, '\sAge="([^"]*)"', 1) END AS INTEGER) AS age
  FROM rows WHERE starts_with(file, 'users')
)
SELECT u.age, count(*) FILTER (WHERE p.post_type_id = 1) AS questions,
       count(*) FILTER (WHERE p.post_type_id = 2) AS answers
FROM posts p JOIN users u ON p.owner_user_id = u.id
WHERE u.age IS NOT NULL GROUP BY u.age ORDER BY u.age
