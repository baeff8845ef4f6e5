-- Question counts and ranks per tag in 2016 and 2009, top ten of 2016.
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
), tagged AS (
  SELECT DISTINCT id_row, y, tag FROM (
    SELECT row_number() OVER () AS id_row, year(creation_time) AS y, unnest(tags) AS tag
    FROM posts WHERE post_type_id = 1 AND tags IS NOT NULL
  ) WHERE y IN (2016, 2009)
), counts AS (
  SELECT tag, count(*) FILTER (WHERE y = 2016) AS c16, count(*) FILTER (WHERE y = 2009) AS c09
  FROM tagged GROUP BY tag
), ranked AS (
  SELECT tag, rank() OVER (ORDER BY c16 DESC) AS r16, c16, rank() OVER (ORDER BY c09 DESC) AS r09, c09 FROM counts
)
SELECT tag, r16::INTEGER AS rank_2016, c16 AS count_2016, r09::INTEGER AS rank_2009, c09 AS count_2009
FROM ranked ORDER BY r16, tag LIMIT 10
