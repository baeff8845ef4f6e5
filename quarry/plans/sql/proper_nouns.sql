-- Six- to nine-letter words always written with a capital initial.
WITH stripped AS (
  SELECT regexp_replace(line, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS s FROM articles
), parts AS (
  SELECT s, strpos(s, chr(9)) AS tab FROM stripped
), docs AS (
  SELECT TRY_CAST(substr(s, 1, tab - 1) AS BIGINT) AS doc_id, substr(s, tab + 1) AS text
  FROM parts
  WHERE tab > 0 AND regexp_full_match(substr(s, 1, tab - 1), '-?[0-9]+')
    AND TRY_CAST(substr(s, 1, tab - 1) AS BIGINT) IS NOT NULL
), stops AS (
  SELECT DISTINCT lower(trim(word)) AS word FROM stop_words WHERE word IS NOT NULL
), toks AS (
  SELECT unnest(regexp_extract_all(text, '[A-Za-z]+')) AS token FROM docs
), g AS (
  SELECT lower(token) AS word,
         count(*) FILTER (WHERE regexp_full_match(token, '[A-Z][a-z]*')) AS count,
         count(*) FILTER (WHERE regexp_matches(token, '^[a-z]')) AS vetoes
  FROM toks WHERE length(token) BETWEEN 6 AND 9 GROUP BY 1
)
SELECT word, count FROM g WHERE count > 0 AND vetoes = 0 ORDER BY count DESC, word ASC LIMIT 10
