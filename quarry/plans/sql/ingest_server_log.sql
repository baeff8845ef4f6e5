-- Well-formed server-log lines as (file, ts, thread, level, message).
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
)
SELECT file, ts, thread, level, message FROM log WHERE ts IS NOT NULL
