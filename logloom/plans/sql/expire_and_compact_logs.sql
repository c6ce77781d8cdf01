-- Each day's rows before and after the upkeep.
WITH dated AS (
    SELECT *,
        TRY_CAST(regexp_extract(file_name, '\.(\d{4}-\d\d-\d\d)\.log$', 1) AS DATE) AS log_date
    FROM log_lines
),
stored AS (
    SELECT *, coalesce(log_date::VARCHAR, 'undated') AS log_day,
        coalesce(log_date < '2024-12-05', false) AS expired
    FROM dated
)
SELECT log_day, count(*) AS n_before,
    count(DISTINCT (file_id, byte_offset)) FILTER (NOT expired) AS n_after, expired
FROM stored
GROUP BY ALL
