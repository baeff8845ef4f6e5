WITH once AS (
    SELECT * FROM topic_records
    QUALIFY row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY timestamp NULLS FIRST, key NULLS FIRST, value NULLS FIRST) = 1
)
SELECT topic, partition, "offset", key, value, timestamp, timestamp::DATE AS day,
       coalesce("offset" - lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") - 1, 0) AS lost_before
FROM once
