-- Hits at four widths, with totals and shares.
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
zoomed AS (
    SELECT seconds, level, unnest([3, 60, 3600, 86400]) AS width_s FROM hits
),
counts AS (
    SELECT width_s, seconds // width_s AS bucket, level, count(*) AS n FROM zoomed GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY width_s, bucket) AS share FROM counts
UNION ALL
SELECT width_s, bucket, 'ALL', sum(n)::BIGINT, 1 FROM counts GROUP BY width_s, bucket
