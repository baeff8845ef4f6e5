-- Per taxpayer, the day(s) of month with the largest summed amount.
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
), per_day AS (
  SELECT user_inn, day(doc_time)::INTEGER AS day, sum(coalesce(total_sum, 0))::BIGINT AS total
  FROM docs GROUP BY ALL
)
SELECT user_inn, day, total FROM per_day
QUALIFY total = max(total) OVER (PARTITION BY user_inn) AND day IS NOT NULL
