WITH parsed AS (
    SELECT line, TRY_CAST(line AS JSON) AS doc FROM receipts_json WHERE ltrim(line, ' \t\r\n') LIKE '{%' AND json_valid(line)
), docs AS (
    SELECT doc->>'$._id."$oid"' AS oid, arg_min(doc, line) AS doc FROM parsed GROUP BY 1
), typed AS (
    SELECT doc->>'$.kktRegId' AS reg, doc->>'$.subtype' AS subtype, TRY_CAST(doc->>'$.content.dateTime."$date"' AS BIGINT) AS ms,
           coalesce(TRY_CAST(doc->>'$.content.totalSum' AS BIGINT), 0) AS amount
    FROM docs
), numbered AS (
    SELECT *, count(*) FILTER (subtype = 'openShift') OVER w AS seq,
           count(*) FILTER (subtype IN ('openShift', 'closeShift')) OVER w AS mark
    FROM typed WHERE reg IS NOT NULL AND ms IS NOT NULL
    WINDOW w AS (PARTITION BY reg ORDER BY ms, subtype RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), marks AS (
    SELECT reg, subtype, ms, lead(subtype) OVER m AS next_subtype, lead(ms) OVER m AS next_ms,
           row_number() OVER m AS mark, count(*) FILTER (subtype = 'openShift') OVER (m ROWS UNBOUNDED PRECEDING) AS seq
    FROM typed WHERE reg IS NOT NULL AND ms IS NOT NULL AND subtype IN ('openShift', 'closeShift')
    WINDOW m AS (PARTITION BY reg ORDER BY ms, subtype)
), sums AS (
    SELECT reg, mark, count(*) AS receipts, sum(amount)::BIGINT AS amount FROM numbered WHERE subtype = 'receipt' GROUP BY ALL
)
SELECT m.reg AS kkt_reg_id, m.seq, make_timestamp(m.ms * 1000) AS opened,
       CASE WHEN next_subtype = 'closeShift' THEN make_timestamp(next_ms * 1000) END AS closed,
       CASE next_subtype WHEN 'closeShift' THEN 'closed' WHEN 'openShift' THEN 'reopened' ELSE 'running' END AS ending,
       coalesce(receipts, 0) AS receipts, coalesce(amount, 0) AS amount
FROM marks m LEFT JOIN sums USING (reg, mark)
WHERE m.subtype = 'openShift'
