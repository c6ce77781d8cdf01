-- The fields of every line.
WITH dated AS (
    SELECT *,
        TRY_CAST(regexp_extract(file_name, '\.(\d{4}-\d\d-\d\d)\.log$', 1) AS DATE) AS log_date
    FROM log_lines
),
matched AS (
    SELECT *, regexp_extract(
        line,
        '(?s)^(\d\d:\d\d:\d\d\.\d{3}) \[(.*?)\] ([^\s\v]+) +(?:([^\s\v-][^\s\v]*) )?- (.*)$',
        ['time', 'thread', 'level', 'logger', 'message']
    ) AS parts
    FROM dated
),
parsed AS (
    SELECT *, CASE WHEN parts.time <> '' THEN parts END AS fields FROM matched
)
SELECT file_id, byte_offset, log_date, fields.time, fields.thread, fields.level,
    nullif(fields.logger, '') AS logger, fields.message
FROM parsed
