-- Taxpayers with a receipt issued while the register had no open shift.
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
), marked AS (
  SELECT user_inn, subtype,
         last(CASE WHEN subtype IN ('openShift', 'closeShift') THEN subtype END IGNORE NULLS) OVER (
           PARTITION BY kkt_reg_id ORDER BY doc_time, subtype, document_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS state
  FROM docs WHERE doc_time IS NOT NULL AND kkt_reg_id IS NOT NULL
)
SELECT DISTINCT user_inn FROM marked
WHERE subtype = 'receipt' AND (state IS NULL OR state <> 'openShift')
ORDER BY user_inn LIMIT 50
