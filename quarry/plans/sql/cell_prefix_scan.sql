-- Receipt cells under the busiest taxpayer's prefix, one map per row key.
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
), cells AS (
  SELECT user_inn, user_inn || '#' || kkt_reg_id || '#' || strftime(doc_time, '%Y%m%d') AS row_key,
         subtype AS family, oid AS qualifier, total_sum::VARCHAR AS value
  FROM docs WHERE user_inn IS NOT NULL AND kkt_reg_id IS NOT NULL AND doc_time IS NOT NULL
), top AS (
  SELECT user_inn FROM cells GROUP BY user_inn ORDER BY count(*) DESC, user_inn LIMIT 1
)
SELECT row_key, map_from_entries(list(struct_pack(k := qualifier, v := value))) AS cells
FROM cells WHERE starts_with(row_key, (SELECT user_inn FROM top) || '#') AND family = 'receipt'
GROUP BY row_key ORDER BY row_key
