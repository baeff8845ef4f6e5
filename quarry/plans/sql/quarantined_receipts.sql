-- Fiscal lines that are not one JSON object.
SELECT line FROM receipts_json
WHERE NOT coalesce(CASE WHEN json_valid(line) THEN json_type(line::JSON) = 'OBJECT' END, false)
