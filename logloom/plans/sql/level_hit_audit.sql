-- Four ways to count each level.
WITH matched AS (
    SELECT *, regexp_extract(
        line,
        '(?s)^(\d\d:\d\d:\d\d\.\d{3}) \[(.*?)\] ([^\s\v]+) +(?:([^\s\v-][^\s\v]*) )?- (.*)$',
        ['time', 'thread', 'level', 'logger', 'message']
    ) AS parts
    FROM log_lines
),
parsed AS (
    SELECT *, CASE WHEN parts.time <> '' THEN parts END AS fields FROM matched
),
hits AS (
    SELECT * FROM (SELECT *, unnest(string_split(line, ' ')) AS level FROM log_lines)
    WHERE level IN ('ERROR', 'WARN', 'INFO', 'DEBUG')
),
white_hits AS (
    SELECT * FROM (SELECT unnest(string_split_regex(line, '[ \t\n\r\f]')) AS level FROM log_lines)
    WHERE level IN ('ERROR', 'WARN', 'INFO', 'DEBUG')
)
SELECT word AS level,
    (SELECT count(*) FROM parsed WHERE fields.level = word) AS n_records,
    (SELECT count(*) FROM log_lines WHERE list_contains(string_split(line, ' '), word)) AS n_lines,
    (SELECT count(*) FROM hits WHERE hits.level = word) AS n_space_hits,
    (SELECT count(*) FROM white_hits WHERE white_hits.level = word) AS n_white_hits
FROM (VALUES ('ERROR'), ('WARN'), ('INFO'), ('DEBUG')) words(word)
