-- Lines with a marker between two moments.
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
)
SELECT file_id, byte_offset, host_id, own_ts AS ts, line
FROM timed
WHERE own_ts >= '2025-03-04 09:00:03' AND own_ts < '2025-03-11 16:05:06'
    AND regexp_matches(line, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}')
