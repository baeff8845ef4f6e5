-- TF-IDF with idf = 1 / ln(1 + document frequency).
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
  SELECT doc_id, unnest(regexp_split_to_array(lower(regexp_replace(text, '^[^\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_]+$', '', 'g')), '[^\p{L}\p{Nd}_]*[\t\n\x0B\f\r\x{85}\p{Z}]+[^\p{L}\p{Nd}_]*')) AS term FROM docs
), kept AS (
  SELECT doc_id, term FROM toks WHERE term <> '' AND term NOT IN (SELECT word FROM stops)
), nt AS (SELECT doc_id, term, count(*) AS nt FROM kept GROUP BY ALL),
n AS (SELECT doc_id, sum(nt) AS n FROM nt GROUP BY ALL),
dt AS (SELECT term, count(*) AS dt FROM nt GROUP BY ALL)
SELECT doc_id, term, (nt.nt / n.n) / ln(1 + dt.dt) AS tf_idf
FROM nt JOIN n USING (doc_id) JOIN dt USING (term)
