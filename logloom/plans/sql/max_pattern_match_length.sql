-- The longest marker in a last token per level.
WITH marked AS (
    SELECT *, string_split(rtrim(line, ' '), ' ')[-1] AS last_token,
        regexp_extract_all(last_token, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}') AS found,
        list_max([length(text) FOR text IN found])::INT AS match_len
    FROM log_lines
),
hits AS (
    SELECT * FROM (SELECT *, unnest(string_split(line, ' ')) AS level FROM marked)
    WHERE level IN ('ERROR', 'WARN', 'INFO', 'DEBUG')
)
SELECT level, max(match_len) AS max_len FROM hits WHERE match_len IS NOT NULL GROUP BY level
