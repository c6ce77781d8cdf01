-- Every interval of the day with moving error totals.
WITH clocked AS (
    SELECT *, line[1:2]::BIGINT * 3600 + line[4:5]::BIGINT * 60 + line[7:8]::BIGINT AS seconds,
        seconds // 3 AS bucket
    FROM log_lines
    WHERE regexp_matches(line, '^[0-9]{2}[^ ][0-9]{2}[^ ][0-9]{2}')
),
hits AS (
    SELECT * FROM (SELECT *, unnest(string_split(line, ' ')) AS level FROM clocked)
    WHERE level IN ('ERROR', 'WARN', 'INFO', 'DEBUG')
),
counts AS (
    SELECT bucket, count(*) FILTER (level = 'ERROR') AS n_error,
        count(*) FILTER (level = 'WARN') AS n_warn, count(*) FILTER (level = 'INFO') AS n_info,
        count(*) FILTER (level = 'DEBUG') AS n_debug
    FROM range(28800) buckets(bucket) LEFT JOIN hits USING (bucket)
    GROUP BY bucket
)
SELECT *, (sum(n_error) OVER (ORDER BY bucket ROWS 19 PRECEDING))::BIGINT AS errors_last_minute,
    (sum(n_error) OVER (ORDER BY bucket))::BIGINT AS errors_so_far
FROM counts
