WITH lines AS (
    SELECT regexp_extract(line, '(?s)^([^ ]+) - - \[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2}) ([^\]]*)\] "([^ "]+) ([^"]*) ([^ "]+)" (\d+) (\d+|-) "([^"]*)" "([^"]*)"$',
                          ['ip', 'stamp', 'zone', 'method', 'url', 'protocol', 'status', 'bytes', 'referer', 'agent']) AS r
    FROM log_lines WHERE starts_with(file, 'access/')
), requests AS (
    SELECT r.ip AS ip, r.agent AS agent, r.url AS url, TRY_CAST(r.status AS INT) AS status, try_strptime(r.stamp, '%d/%b/%Y:%H:%M:%S') AS ts FROM lines
), marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER c > INTERVAL 30 MINUTES, true)::INT AS new
    FROM requests WHERE ts IS NOT NULL AND status IS NOT NULL
    WINDOW c AS (PARTITION BY ip, agent ORDER BY ts)
), numbered AS (
    SELECT *, sum(new) OVER (PARTITION BY ip, agent ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT ip, agent, min(ts) AS started, max(ts) AS ended, count(*) AS requests, count(DISTINCT url) AS pages, count(*) FILTER (status >= 400) AS errors,
       first(url ORDER BY ts, url) AS entry_url, first(url ORDER BY ts DESC, url) AS exit_url
FROM numbered GROUP BY ip, agent, visit
