-- Space-separated agent tokens, rarest first.
WITH acc AS (
  SELECT line FROM log_lines WHERE starts_with(file, 'access/') AND regexp_matches(line, '(?s)^([^ ]+) - - \[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2}) (?:[^\]]*)\] "([^ "]+) ([^"]*) ([^ "]+)" (\d+) (\d+|-) "([^"]*)" "([^"]*)"$')
), parsed AS (
  SELECT regexp_extract(line, '(?s)^([^ ]+) - - \[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2}) (?:[^\]]*)\] "([^ "]+) ([^"]*) ([^ "]+)" (\d+) (\d+|-) "([^"]*)" "([^"]*)"$', 1) AS ip,
         try_strptime(regexp_extract(line, '(?s)^([^ ]+) - - \[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2}) (?:[^\]]*)\] "([^ "]+) ([^"]*) ([^ "]+)" (\d+) (\d+|-) "([^"]*)" "([^"]*)"$', 2), '%d/%b/%Y:%H:%M:%S') AS ts,
         regexp_extract(line, '(?s)^([^ ]+) - - \[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2}) (?:[^\]]*)\] "([^ "]+) ([^"]*) ([^ "]+)" (\d+) (\d+|-) "([^"]*)" "([^"]*)"$', 3) AS method,
         regexp_extract(line, '(?s)^([^ ]+) - - \[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2}) (?:[^\]]*)\] "([^ "]+) ([^"]*) ([^ "]+)" (\d+) (\d+|-) "([^"]*)" "([^"]*)"$', 4) AS url,
         regexp_extract(line, '(?s)^([^ ]+) - - \[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2}) (?:[^\]]*)\] "([^ "]+) ([^"]*) ([^ "]+)" (\d+) (\d+|-) "([^"]*)" "([^"]*)"$', 5) AS protocol,
         TRY_CAST(regexp_extract(line, '(?s)^([^ ]+) - - \[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2}) (?:[^\]]*)\] "([^ "]+) ([^"]*) ([^ "]+)" (\d+) (\d+|-) "([^"]*)" "([^"]*)"$', 6) AS INTEGER) AS status,
         TRY_CAST(nullif(regexp_extract(line, '(?s)^([^ ]+) - - \[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2}) (?:[^\]]*)\] "([^ "]+) ([^"]*) ([^ "]+)" (\d+) (\d+|-) "([^"]*)" "([^"]*)"$', 7), '-') AS BIGINT) AS bytes,
         regexp_extract(line, '(?s)^([^ ]+) - - \[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2}) (?:[^\]]*)\] "([^ "]+) ([^"]*) ([^ "]+)" (\d+) (\d+|-) "([^"]*)" "([^"]*)"$', 8) AS referer,
         regexp_extract(line, '(?s)^([^ ]+) - - \[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2}) (?:[^\]]*)\] "([^ "]+) ([^"]*) ([^ "]+)" (\d+) (\d+|-) "([^"]*)" "([^"]*)"$', 9) AS agent
  FROM acc
), requests AS (
  SELECT *, hour(ts)::INTEGER AS hour FROM parsed WHERE ts IS NOT NULL AND status IS NOT NULL
)
SELECT token, count(*) AS count FROM (SELECT unnest(string_split(agent, ' ')) AS token FROM requests)
GROUP BY token ORDER BY count ASC, token ASC
