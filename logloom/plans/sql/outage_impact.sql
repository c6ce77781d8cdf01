-- What each host logged during each of its outages.
WITH records AS (
    SELECT DISTINCT * FROM log_records
)
SELECT outage_id, o.host_id, count(record_id) AS n, count(*) FILTER (level = 'ERROR') AS n_errors,
    count(*) FILTER (level = 'WARN') AS n_warnings,
    min(ts) FILTER (level = 'ERROR') AS first_error_ts
FROM outages o LEFT JOIN records r
    ON o.host_id = r.host_id AND ts >= started_at AND ts < coalesce(ended_at, 'infinity')
GROUP BY ALL
