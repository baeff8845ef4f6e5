WITH RECURSIVE syncs AS (
    SELECT DISTINCT uid, partner_id, partner_uid FROM partner_requests WHERE kind = 'sync' AND uid IS NOT NULL
), links AS (
    SELECT DISTINCT a.uid AS a, b.uid AS b
    FROM syncs a JOIN (SELECT partner_id, partner_uid, min(uid) AS uid FROM syncs WHERE partner_uid IS NOT NULL GROUP BY ALL) b USING (partner_id, partner_uid)
), linked AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reached AS (
    SELECT uid AS origin, uid FROM syncs
    UNION
    SELECT origin, b FROM reached JOIN linked ON a = uid
), grouped AS (
    SELECT uid, min(origin) AS group_uid FROM reached GROUP BY uid
)
SELECT uid, group_uid, count(*) OVER (PARTITION BY group_uid) AS group_size FROM grouped
