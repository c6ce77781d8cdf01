-- All dated lines in one order.
WITH lines AS (
    SELECT DISTINCT * FROM log_lines
),
dated AS (
    SELECT *,
        TRY_CAST(regexp_extract(file_name, '\.(\d{4}-\d\d-\d\d)\.log$', 1) AS DATE) AS log_date
    FROM lines
),
timed AS (
    SELECT *, CASE WHEN regexp_matches(line, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}')
        THEN log_date + line[1:12]::TIME END AS own_ts
    FROM dated
    WHERE log_date IS NOT NULL
),
filled AS (
    SELECT *, coalesce(
        last_value(own_ts IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY byte_offset),
        log_date::TIMESTAMP
    ) AS ts
    FROM timed
)
SELECT row_number() OVER (ORDER BY ts, file_id, byte_offset) AS position, ts, file_id, byte_offset,
    line
FROM filled
