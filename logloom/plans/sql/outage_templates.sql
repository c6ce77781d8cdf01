-- How many records of each template fall inside a closed ticket of their host.
WITH masked AS (
    SELECT *, array_to_string([
        CASE WHEN regexp_matches(token, '[0-9]') THEN '<*>' ELSE token END
        FOR token IN string_split(regexp_extract(message, '^[^\n\r]*'), ' ') IF token <> ''
    ], ' ') AS template
    FROM (SELECT DISTINCT * FROM log_records)
),
marked AS (
    SELECT template, EXISTS (
        SELECT * FROM outages o
        WHERE o.host_id = m.host_id AND started_at <= ts AND ts < ended_at
    ) AS in_outage
    FROM masked m
    WHERE template <> ''
)
SELECT template, count(*) AS n, count(*) FILTER (in_outage) AS n_in_outage,
    n_in_outage / n AS outage_share
FROM marked
GROUP BY template
HAVING n_in_outage > 0
