-- Hits and the longest last token per level.
WITH white_hits AS (
    SELECT * FROM (SELECT unnest(string_split_regex(line, '[ \t\n\r\f]')) AS level FROM log_lines)
    WHERE level IN ('ERROR', 'WARN', 'INFO', 'DEBUG')
),
measured AS (
    SELECT *, string_split(rtrim(line, ' '), ' ')[-1] AS last_token,
        length(regexp_replace(last_token, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::INT AS token_len
    FROM log_lines
),
hits AS (
    SELECT * FROM (SELECT *, unnest(string_split(line, ' ')) AS level FROM measured)
    WHERE level IN ('ERROR', 'WARN', 'INFO', 'DEBUG')
)
SELECT level, n, max_len
FROM (SELECT level, count(*) AS n FROM white_hits GROUP BY level)
LEFT JOIN (SELECT level, max(token_len) AS max_len FROM hits GROUP BY level) USING (level)
