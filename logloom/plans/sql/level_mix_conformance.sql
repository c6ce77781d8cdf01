-- Each host's level counts against the standard mix.
WITH lines AS (
    SELECT DISTINCT * FROM log_lines
),
hits AS (
    SELECT * FROM (SELECT *, unnest(string_split(line, ' ')) AS level FROM lines)
    WHERE level IN ('ERROR', 'WARN', 'INFO', 'DEBUG')
),
expected AS (
    SELECT host_id, count(*) AS total, unnest(['ERROR', 'WARN', 'DEBUG', 'INFO']) AS level,
        unnest([1, 19, 10, 70]) AS p
    FROM hits
    GROUP BY host_id
),
counts AS (
    SELECT host_id, level, count(line) AS n, total, p
    FROM expected LEFT JOIN hits USING (host_id, level)
    GROUP BY ALL
)
SELECT host_id, level, n, total, p AS expected_pct,
    (100 * n - p * total) / sqrt(p * (100 - p) * total) AS z, abs(z) > 4 AS off_profile
FROM counts
