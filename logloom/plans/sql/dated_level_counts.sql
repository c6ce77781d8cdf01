-- Hits per 3-second interval of the calendar.
WITH lines AS (
    SELECT DISTINCT * FROM log_lines
),
dated AS (
    SELECT *,
        TRY_CAST(regexp_extract(file_name, '\.(\d{4}-\d\d-\d\d)\.log$', 1) AS DATE) AS log_date
    FROM lines
),
clocked AS (
    SELECT *, line[1:2]::BIGINT * 3600 + line[4:5]::BIGINT * 60 + line[7:8]::BIGINT AS seconds,
        seconds // 3 AS bucket
    FROM dated
    WHERE regexp_matches(line, '^[0-9]{2}[^ ][0-9]{2}[^ ][0-9]{2}')
),
hits AS (
    SELECT * FROM (SELECT *, unnest(string_split(line, ' ')) AS level FROM clocked)
    WHERE level IN ('ERROR', 'WARN', 'INFO', 'DEBUG')
)
SELECT log_date + to_seconds(bucket * 3) AS window_start, level, count(*) AS n,
    count(DISTINCT host_id) AS n_hosts
FROM hits
WHERE log_date IS NOT NULL AND regexp_matches(line, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
GROUP BY ALL
