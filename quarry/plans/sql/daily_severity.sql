-- Days with the most errors, then warnings.
WITH srv AS (
  SELECT file, line FROM log_lines
  WHERE starts_with(file, 'server/')
    AND regexp_matches(line, '(?s)^\[(\d{4}-\d{2}-\d{2})\.(\d{2}:\d{2}:\d{2})\] \[(.+?) thread/([A-Z]+)\]: (.*)$')
), log AS (
  SELECT file,
         try_strptime(regexp_extract(line, '(?s)^\[(\d{4}-\d{2}-\d{2})\.(\d{2}:\d{2}:\d{2})\] \[(.+?) thread/([A-Z]+)\]: (.*)$', 1) || ' ' ||
                      regexp_extract(line, '(?s)^\[(\d{4}-\d{2}-\d{2})\.(\d{2}:\d{2}:\d{2})\] \[(.+?) thread/([A-Z]+)\]: (.*)$', 2), '%Y-%m-%d %H:%M:%S') AS ts,
         regexp_extract(line, '(?s)^\[(\d{4}-\d{2}-\d{2})\.(\d{2}:\d{2}:\d{2})\] \[(.+?) thread/([A-Z]+)\]: (.*)$', 3) AS thread,
         regexp_extract(line, '(?s)^\[(\d{4}-\d{2}-\d{2})\.(\d{2}:\d{2}:\d{2})\] \[(.+?) thread/([A-Z]+)\]: (.*)$', 4) AS level,
         regexp_extract(line, '(?s)^\[(\d{4}-\d{2}-\d{2})\.(\d{2}:\d{2}:\d{2})\] \[(.+?) thread/([A-Z]+)\]: (.*)$', 5) AS message
  FROM srv
), per_day AS (
  SELECT ts::DATE AS date, count(*) FILTER (WHERE level = 'ERROR') AS errors,
         count(*) FILTER (WHERE level = 'WARN') AS warnings
  FROM log WHERE ts IS NOT NULL GROUP BY 1
)
SELECT date, errors, warnings FROM per_day WHERE errors > 0 OR warnings > 0
ORDER BY errors DESC, warnings DESC, date ASC LIMIT 10
