-- Templates that a service first logged after the release.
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
)
SELECT coalesce(service, '(unknown)') AS service, template, min(ts) AS first_ts, count(*) AS n,
    count(*) FILTER (level = 'ERROR') AS n_errors, count(DISTINCT host_id) AS n_hosts
FROM templated LEFT JOIN log_hosts USING (host_id)
GROUP BY ALL
HAVING first_ts >= '2025-03-10'
