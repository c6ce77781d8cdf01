-- Records by template.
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
SELECT template, count(*) AS n, count(*) FILTER (level = 'ERROR') AS n_errors,
    count(DISTINCT host_id) AS n_hosts, min(ts) AS first_ts, max(ts) AS last_ts,
    first(record_id ORDER BY ts, record_id) AS example_id
FROM templated
GROUP BY template
