-- Hits per level between any white space.
WITH white_hits AS (
    SELECT * FROM (SELECT unnest(string_split_regex(line, '[ \t\n\r\f]')) AS level FROM log_lines)
    WHERE level IN ('ERROR', 'WARN', 'INFO', 'DEBUG')
)
SELECT level, count(*) AS n FROM white_hits GROUP BY level
