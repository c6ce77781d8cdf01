-- How often each template of warning is followed by an error on its host within a minute.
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
leads AS (
    SELECT w.record_id, w.template, epoch_us(min(e.ts)) - epoch_us(w.ts) AS lead_us
    FROM templated w LEFT JOIN (SELECT * FROM records WHERE level = 'ERROR') e
        ON w.host_id = e.host_id AND e.ts BETWEEN w.ts AND w.ts + INTERVAL 1 MINUTE
    WHERE w.level = 'WARN'
    GROUP BY w.record_id, w.template, w.ts
)
SELECT template, count(*) AS n, count(lead_us) AS n_followed, n_followed / n AS followed_share,
    avg(lead_us) / 1e6 AS mean_lead_s
FROM leads
GROUP BY template
