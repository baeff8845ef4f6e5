-- Taxpayers whose mean amount before 13:00 exceeds the mean from 13:00 on.
WITH objs AS (
  SELECT line FROM receipts_json WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'
), parsed AS (
  SELECT json_extract_string(line, '/_id/$oid') AS oid,
         json_extract_string(line, '/kktRegId') AS kkt_reg_id,
         json_extract_string(line, '/subtype') AS subtype,
         json_extract_string(line, '/content/userInn') AS user_inn,
         epoch_ms(TRY_CAST(json_extract_string(line, '/receiveDate/$date') AS BIGINT)) AS receive_time,
         epoch_ms(TRY_CAST(json_extract_string(line, '/content/dateTime/$date') AS BIGINT)) AS doc_time,
         TRY_CAST(json_extract_string(line, '/content/totalSum') AS BIGINT) AS total_sum,
         TRY_CAST(json_extract_string(line, '/content/shiftNumber') AS INTEGER) AS shift_number,
         TRY_CAST(json_extract_string(line, '/documentId') AS INTEGER) AS document_id,
         line
  FROM objs
), docs AS (
  SELECT * EXCLUDE (line) FROM parsed
  QUALIFY row_number() OVER (PARTITION BY oid ORDER BY line) = 1
), means AS (
  SELECT user_inn,
         avg(coalesce(total_sum, 0)) FILTER (WHERE hour(doc_time) < 13) AS m,
         avg(coalesce(total_sum, 0)) FILTER (WHERE hour(doc_time) >= 13) AS e
  FROM docs WHERE user_inn IS NOT NULL AND doc_time IS NOT NULL GROUP BY user_inn
)
SELECT user_inn, round(m)::BIGINT AS morning_avg, round(e)::BIGINT AS evening_avg FROM means
WHERE m IS NOT NULL AND e IS NOT NULL AND m > e
ORDER BY morning_avg, user_inn LIMIT 50
