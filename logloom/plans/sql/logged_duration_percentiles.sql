-- Nearest-rank percentiles of the milliseconds in messages, by day and template.
WITH records AS (
    SELECT DISTINCT * FROM log_records
),
masked AS (
    SELECT *, array_to_string([
        CASE WHEN regexp_matches(token, '[0-9]') THEN '<*>' ELSE token END
        FOR token IN string_split(regexp_extract(message, '^[^\n\r]*'), ' ') IF token <> ''
    ], ' ') AS template
    FROM records
),
templated AS (
    SELECT * FROM masked WHERE template <> ''
),
timed AS (
    SELECT *,
        TRY_CAST(regexp_extract(message, '(?:^| )([0-9]{1,12}) ms(?:$|[\s\v])', 1) AS BIGINT) AS ms
    FROM templated
)
SELECT ts::DATE AS log_date, template, count(*) AS n,
    list(ms ORDER BY ms)[(50 * n + 99) // 100] AS p50_ms,
    list(ms ORDER BY ms)[(95 * n + 99) // 100] AS p95_ms,
    list(ms ORDER BY ms)[(99 * n + 99) // 100] AS p99_ms, max(ms) AS max_ms
FROM timed
WHERE ms IS NOT NULL
GROUP BY log_date, template
