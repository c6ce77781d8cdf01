-- Each thread's stretches without a pause of more than five minutes.
WITH records AS (
    SELECT DISTINCT * FROM log_records
),
paused AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY host_id, thread ORDER BY ts, record_id) AS pause
    FROM records
    WHERE thread IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 5 MINUTE)
        OVER (PARTITION BY host_id, thread ORDER BY ts, record_id) AS session_no
    FROM paused
)
SELECT host_id, thread, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n,
    count(*) FILTER (level = 'ERROR') AS n_errors, last(level ORDER BY ts, record_id) AS last_level
FROM numbered
GROUP BY host_id, thread, session_no
