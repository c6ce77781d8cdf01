-- Pauses of more than 30 minutes in each host's on-time records.
WITH records AS (
    SELECT DISTINCT * FROM log_records WHERE shipped_at <= ts + INTERVAL 10 MINUTE
)
SELECT host_id, ts AS silent_from, lead(ts) OVER (PARTITION BY host_id ORDER BY ts) AS silent_until
FROM records
QUALIFY coalesce(silent_until, max(ts) OVER ()) > ts + INTERVAL 30 MINUTE
