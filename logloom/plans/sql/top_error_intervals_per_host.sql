-- Each host's three worst intervals of each day.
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
    WHERE level = 'ERROR'
),
counts AS (
    SELECT host_id, log_date, bucket, count(*) AS n
    FROM hits
    WHERE log_date IS NOT NULL
    GROUP BY ALL
)
SELECT host_id, log_date,
    (row_number() OVER (PARTITION BY host_id, log_date ORDER BY n DESC, bucket))::INT AS position,
    bucket, n, n / sum(n) OVER (PARTITION BY host_id, log_date) AS share
FROM counts
QUALIFY position <= 3
