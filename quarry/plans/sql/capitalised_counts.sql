-- Capitalised word-character runs of three or more characters, case kept.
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
  SELECT unnest(regexp_extract_all(text, '[\p{L}\p{Nd}_]+')) AS token FROM docs
)
SELECT token AS word, count(*) AS count FROM toks
WHERE regexp_full_match(token, '\p{Lu}\p{Ll}{2,}')
GROUP BY token ORDER BY count DESC, word ASC
