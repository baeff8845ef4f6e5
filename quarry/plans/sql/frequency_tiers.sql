-- Every word under each power of ten not above its count.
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
), pieces AS (
  SELECT unnest(regexp_split_to_array(text, '[\t\n\x0B\f\r\x{85}\p{Z}]+')) AS p FROM docs
), toks AS (
  SELECT lower(regexp_extract(p, '[\p{L}\p{Nd}_]+')) AS word FROM pieces
), counts AS (SELECT word, count(*) AS c FROM toks WHERE word <> '' GROUP BY word)
SELECT (10 ** j)::BIGINT AS tier, word, c AS count
FROM counts, range(0, length(c::VARCHAR)) r(j)
