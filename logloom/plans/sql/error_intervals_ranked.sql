-- Intervals of the day by their errors.
WITH clocked AS (
    SELECT *, line[1:2]::BIGINT * 3600 + line[4:5]::BIGINT * 60 + line[7:8]::BIGINT AS seconds,
        seconds // 3 AS bucket
    FROM log_lines
    WHERE regexp_matches(line, '^[0-9]{2}[^ ][0-9]{2}[^ ][0-9]{2}')
),
hits AS (
    SELECT * FROM (SELECT *, unnest(string_split(line, ' ')) AS level FROM clocked)
    WHERE level = 'ERROR'
)
SELECT row_number() OVER (ORDER BY count(*) DESC, bucket) AS position, count(*) AS n, bucket,
    concat_ws(':', bucket * 3 // 3600, bucket * 3 // 60 % 60, bucket * 3 % 60) AS interval_start,
    level
FROM hits
GROUP BY bucket, level
