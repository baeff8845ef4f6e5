WITH requests AS (
    SELECT regexp_extract(line, '^([^ ]+) - - ', 1) AS ip FROM log_lines
    WHERE starts_with(file, 'access/')
      AND regexp_matches(line, '(?s)^([^ ]+) - - \[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2}) ([^\]]*)\] "([^ "]+) ([^"]*) ([^ "]+)" (\d+) (\d+|-) "([^"]*)" "([^"]*)"$')
)
SELECT region, count(*) AS hits FROM requests JOIN (SELECT DISTINCT * FROM ip_regions) USING (ip) GROUP BY region
