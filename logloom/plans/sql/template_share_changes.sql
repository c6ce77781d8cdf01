-- Templates whose share of all records clearly changed at the release.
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
counts AS (
    SELECT template, count(*) FILTER (ts < '2025-03-10') AS n_before,
        count(*) FILTER (ts >= '2025-03-10') AS n_after
    FROM templated
    GROUP BY template
),
totals AS (
    SELECT *, nullif(sum(n_before) OVER (), 0) AS all_before,
        nullif(sum(n_after) OVER (), 0) AS all_after,
        (n_before + n_after) / (all_before + all_after) AS pooled
    FROM counts
)
SELECT template, n_before, n_after, n_before / all_before AS share_before,
    n_after / all_after AS share_after,
    (share_after - share_before)
        / nullif(sqrt(pooled * (1 - pooled) * (1 / all_before + 1 / all_after)), 0) AS z
FROM totals
WHERE abs(z) > 4 AND greatest(share_before, share_after) >= 1.25 * least(share_before, share_after)
