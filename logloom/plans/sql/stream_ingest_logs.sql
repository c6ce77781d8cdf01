-- The distinct lines that have a date, a layout and a real time.
WITH lines AS (
    SELECT DISTINCT * FROM log_lines
),
dated AS (
    SELECT *,
        TRY_CAST(regexp_extract(file_name, '\.(\d{4}-\d\d-\d\d)\.log$', 1) AS DATE) AS log_date
    FROM lines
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
SELECT file_id, byte_offset, host_id, log_date, log_date + fields.time::TIME AS ts, fields.thread,
    fields.level, nullif(fields.logger, '') AS logger, fields.message
FROM parsed
WHERE log_date IS NOT NULL
    AND regexp_full_match(fields.time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}')
