-- Hits on lines with a marker per interval and level.
WITH clocked AS (
    SELECT *, line[1:2]::BIGINT * 3600 + line[4:5]::BIGINT * 60 + line[7:8]::BIGINT AS seconds,
        seconds // 3 AS bucket
    FROM log_lines
    WHERE regexp_matches(line, '^[0-9]{2}[^ ][0-9]{2}[^ ][0-9]{2}')
),
marked AS (
    SELECT *, string_split(rtrim(line, ' '), ' ')[-1] AS last_token,
        regexp_extract_all(last_token, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}') AS found,
        list_max([length(text) FOR text IN found])::INT AS match_len
    FROM clocked
),
hits AS (
    SELECT * FROM (SELECT *, unnest(string_split(line, ' ')) AS level FROM marked)
    WHERE level IN ('ERROR', 'WARN', 'INFO', 'DEBUG')
)
SELECT bucket, level, count(match_len) AS n_marked, count(*) AS n, max(match_len) AS max_len
FROM hits
GROUP BY ALL
HAVING n_marked > 0
