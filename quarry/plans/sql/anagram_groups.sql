-- Groups of distinct letter-only words that are anagrams of each other.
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
), counts AS (
  SELECT token AS word, count(*) AS c FROM toks
  WHERE token <> '' AND regexp_full_match(token, '\p{L}+') AND token NOT IN (SELECT word FROM stops)
  GROUP BY token
)
SELECT sum(c)::BIGINT AS total, array_to_string(list_sort(string_split(word, '')), '') AS anagram_key,
       count(*)::INTEGER AS size, array_to_string(list_sort(list(word)), ',') AS words
FROM counts GROUP BY anagram_key HAVING count(*) >= 2
ORDER BY total DESC, anagram_key ASC
