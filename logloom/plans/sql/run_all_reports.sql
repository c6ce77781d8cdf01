-- Every line of the six report outputs.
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
    SELECT bucket, level, count(*) AS n,
        concat_ws(':', bucket * 3 // 3600, bucket * 3 // 60 % 60, bucket * 3 % 60)
            || '  ' || level AS key
    FROM hits
    GROUP BY bucket, level
),
white_hits AS (
    SELECT * FROM (SELECT unnest(string_split_regex(line, '[ \t\n\r\f]')) AS level FROM log_lines)
    WHERE level IN ('ERROR', 'WARN', 'INFO', 'DEBUG')
),
measured AS (
    SELECT *, string_split(rtrim(line, ' '), ' ')[-1] AS last_token,
        length(regexp_replace(last_token, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::INT AS token_len
    FROM log_lines
),
measured_hits AS (
    SELECT * FROM (SELECT *, unnest(string_split(line, ' ')) AS level FROM measured)
    WHERE level IN ('ERROR', 'WARN', 'INFO', 'DEBUG')
),
pairs AS (
    SELECT 1 AS output_no, bucket || ' ' || level AS key, n FROM counts
    UNION ALL SELECT 2, key, n FROM counts
    UNION ALL SELECT 3, bucket || ' ' || level, n FROM counts WHERE level = 'ERROR'
    UNION ALL SELECT 5, level, count(*) FROM white_hits GROUP BY level
    UNION ALL SELECT 6, level, max(token_len) FROM measured_hits GROUP BY level
)
SELECT output_no, row_number() OVER (PARTITION BY output_no ORDER BY key) AS line_no,
    key || ',' || n AS text
FROM pairs
UNION ALL
SELECT 4, row_number() OVER (ORDER BY n DESC, bucket), n || ',' || key
FROM counts
WHERE level = 'ERROR'
