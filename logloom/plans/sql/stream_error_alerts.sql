-- Five-minute windows with at least ten on-time errors of one host.
WITH records AS (
    SELECT DISTINCT * FROM log_records WHERE shipped_at <= ts + INTERVAL 10 MINUTE
),
spread AS (
    SELECT *, date_trunc('minute', ts) - to_minutes(unnest(range(5))) AS window_start FROM records
)
SELECT host_id, window_start, count(*) FILTER (level = 'ERROR') AS n_errors, count(*) AS n
FROM spread
GROUP BY ALL
HAVING n_errors >= 10
