-- Storms of at least ten errors that share no minute with a ticket of their host.
WITH paused AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY host_id ORDER BY ts) AS pause
    FROM (SELECT DISTINCT * FROM log_records WHERE level = 'ERROR')
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 2 MINUTE)
        OVER (PARTITION BY host_id ORDER BY ts) AS storm_no
    FROM paused
),
storms AS (
    SELECT host_id, min(ts) AS first_error_ts, max(ts) AS last_error_ts, count(*) AS n_errors
    FROM numbered
    GROUP BY host_id, storm_no
)
SELECT * FROM storms s
WHERE n_errors >= 10 AND NOT EXISTS (
    SELECT * FROM outages o
    WHERE o.host_id = s.host_id AND date_trunc('minute', started_at) <= last_error_ts
        AND coalesce(ended_at, 'infinity')
            > greatest(started_at, date_trunc('minute', first_error_ts))
)
