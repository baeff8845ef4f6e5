-- Adjacent pairs starting with the most frequent token of five or more characters.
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
), arr AS (
  SELECT list_filter(regexp_split_to_array(lower(regexp_replace(text, '^[^\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_]+$', '', 'g')), '[^\p{L}\p{Nd}_]*[\t\n\x0B\f\r\x{85}\p{Z}]+[^\p{L}\p{Nd}_]*'), lambda x: x <> '') AS t FROM docs
), pairs AS (
  SELECT t[i] AS w1, t[i + 1] AS w2 FROM arr, range(1, len(t)) r(i)
), top AS (
  SELECT tok FROM (SELECT unnest(t) AS tok FROM arr) WHERE length(tok) >= 5
  GROUP BY tok ORDER BY count(*) DESC, tok ASC LIMIT 1
)
SELECT w1 || '_' || w2 AS pair, count(*) AS count FROM pairs WHERE w1 = (SELECT tok FROM top)
GROUP BY pair ORDER BY pair
