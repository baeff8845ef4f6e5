-- Top bigrams of squashed tokens by NPMI, probabilities over all tokens.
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
  SELECT list_filter(list_transform(regexp_split_to_array(text, '[\t\n\x0B\f\r\x{85}\p{Z}]+'),
                                    lambda p: lower(regexp_replace(p, '[^\p{L}\p{Nd}_]', '', 'g'))),
                     lambda x: x <> '' AND NOT list_contains(sl.l, x)) AS t FROM docs, (SELECT coalesce(list(word), []) AS l FROM stops) sl
), unis AS (
  SELECT tok AS word, count(*) AS c FROM (SELECT unnest(t) AS tok FROM arr) GROUP BY tok
), pairs AS (
  SELECT t[i] AS word1, t[i + 1] AS word2 FROM arr, range(1, len(t)) r(i)
), pc AS (SELECT word1, word2, count(*) AS count FROM pairs GROUP BY ALL), tot AS (SELECT sum(c) AS w FROM unis)
SELECT word1, word2, count,
       ln((count / tot.w) / ((u1.c / tot.w) * (u2.c / tot.w))) / -ln(count / tot.w) AS npmi
FROM pc JOIN unis u1 ON u1.word = pc.word1 JOIN unis u2 ON u2.word = pc.word2, tot
WHERE count >= 500
ORDER BY npmi DESC, word1, word2 LIMIT 38
