WITH syncs AS (
    SELECT * FROM partner_requests WHERE kind = 'sync' AND uid IS NOT NULL AND partner_uid IS NOT NULL
), asked AS (
    SELECT *, CASE WHEN partner_uid IS NULL THEN 'to_partner' ELSE 'to_own' END AS direction
    FROM partner_requests WHERE kind = 'lookup' AND (uid IS NULL) <> (partner_uid IS NULL)
), answered AS (
    SELECT a.request_id, a.partner_id, a.direction, a.ts, a.ttl, max(s.ts) AS synced
    FROM asked a LEFT JOIN syncs s ON s.partner_id = a.partner_id AND s.ts <= a.ts
        AND CASE WHEN a.direction = 'to_partner' THEN s.uid = a.uid ELSE s.partner_uid = a.partner_uid END
    GROUP BY ALL
), judged AS (
    SELECT *, epoch_us(ts) - epoch_us(synced) < coalesce(ttl, 0) * 1e6 AS fresh FROM answered
)
SELECT partner_id, direction, count(*) AS lookups, count(*) FILTER (fresh) AS matched, count(*) FILTER (NOT fresh) AS expired,
       count(*) FILTER (synced IS NULL) AS "unknown"
FROM judged GROUP BY ALL
