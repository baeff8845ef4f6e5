-- Share of boundary tokens that are stop words.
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
  SELECT unnest(regexp_split_to_array(lower(text), '[^\p{L}\p{Nd}_]*[\t\n\x0B\f\r\x{85}\p{Z}]+[^\p{L}\p{Nd}_]*')) AS token FROM docs
), kept AS (SELECT token FROM toks WHERE token <> '')
SELECT count(*) FILTER (WHERE token IN (SELECT word FROM stops)) AS stop_tokens,
       count(*) AS all_tokens,
       round(100.0 * count(*) FILTER (WHERE token IN (SELECT word FROM stops)) / nullif(count(*), 0), 3)::DOUBLE AS percent
FROM kept
