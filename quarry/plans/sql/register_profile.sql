-- Per register: the latest document's shift and taxpayer, and receipt counters.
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
)
SELECT kkt_reg_id,
       arg_max(shift_number, (coalesce(epoch_ms(doc_time), -9223372036854775807), coalesce(document_id, -2147483648))) AS last_shift,
       arg_max(user_inn, (coalesce(epoch_ms(doc_time), -9223372036854775807), coalesce(document_id, -2147483648))) AS last_inn,
       count(*) FILTER (WHERE subtype = 'receipt') AS receipts,
       coalesce(sum(coalesce(total_sum, 0)) FILTER (WHERE subtype = 'receipt'), 0)::BIGINT AS amount
FROM docs WHERE kkt_reg_id IS NOT NULL GROUP BY kkt_reg_id
