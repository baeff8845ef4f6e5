-- Words written as a name in at least 99.5% of their uses.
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
  SELECT unnest(regexp_split_to_array(regexp_replace(text, '^[^\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_]+$', '', 'g'), '[^\p{L}\p{Nd}_]*[\t\n\x0B\f\r\x{85}\p{Z}]+[^\p{L}\p{Nd}_]*')) AS token FROM docs
), g AS (
  SELECT lower(token) AS word,
         count(*) FILTER (WHERE regexp_full_match(token, '\p{Lu}[^\p{Lu}]*[\p{Ll}\p{Lt}][^\p{Lu}]*')) AS name_count,
         count(*) AS total
  FROM toks WHERE token <> '' GROUP BY 1
)
SELECT word, name_count, total FROM g
WHERE word NOT IN (SELECT word FROM stops) AND name_count >= total * 0.995
ORDER BY name_count DESC, word ASC
